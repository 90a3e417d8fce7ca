"""Main text of web pages, by the container that a host's pages agree on.

Every page is read into text blocks and the containers around them.  On its own
it can only guess which container is the article; pages of one host are built
alike, so each page votes for its best container, as a path of tags and classes
without numbers, and the path with the most voted text wins the host.  Pages are
then read again, keeping the text under the winning path.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.llm.shared import read_table, stored

#: Elements that can hold an article; the others only mark up text.
CONTAINERS = frozenset("html body main article section div td center".split())
#: Elements whose text stands on its own, apart from that before and after.
BLOCKS = CONTAINERS | frozenset(
    "p h1 h2 h3 h4 h5 h6 li ul ol dl dt dd table thead tbody tfoot tr th caption blockquote pre hr address "
    "figure figcaption header footer nav aside form fieldset details summary".split())
#: Elements whose class, id or role can name a part of the page.  Identifiers of headings come from their text.
NAMED_PARTS = BLOCKS - frozenset("html body h1 h2 h3 h4 h5 h6".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements without any main text.
LEFT_OUT = frozenset(
    "head script style noscript template nav footer aside button select textarea iframe object svg "
    "canvas dialog menu".split())
#: Words in a class, id or role that name a part around the article.
LEFT_OUT_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies "
    "consent gdpr notice notices alert menu nav navbar navigation breadcrumb breadcrumbs sidebar aside footer "
    "masthead topbar comment comments disqus reply replies respond share sharing social related recommended "
    "newsletter subscribe subscription signup login popup modal overlay widget complementary contentinfo "
    "search pagination pager skip".split())
#: Classes that tell the topics of a post, and those that tell that it is one.
TOPICS = re.compile(r"(?<![\w-])(?:category|tag)-[\w-]+")
POSTS = frozenset("post hentry entry".split())
#: Classes of articles that are reader comments.
COMMENTS = frozenset("comment comments reply replies".split())
#: Elements that a new one of the same kind closes, and where the search for it ends.
SIBLINGS = {"li": ("ul", "ol"), "dt": ("dl",), "dd": ("dl",), "tr": ("table",), "td": ("tr", "table"),
            "th": ("tr", "table"), "option": ("select",)}
#: Share of a container's text that one inside it needs to take its place.
MOST = 0.6


def names_left_out(marks: str) -> bool:
    """Whether a class, id or role names a part around the article."""
    return not LEFT_OUT_NAMES.isdisjoint(re.split(r"[^a-z]+", marks.lower()))


class PageReader(HTMLParser):
    """Text blocks of one page, and the containers they stand in."""

    def __init__(self, html: str, path: list[str] | None = None):
        super().__init__(convert_charrefs=True)
        self.path = path
        #: Of each container: its parent, its name, how much of ``path`` it has
        #: matched, and whether it is inside the whole path.
        self.containers: list[tuple[int, str, int, bool]] = [(-1, "", 0, path == [])]
        #: Elements that are left out unless they hold most of the page's text, as a
        #: form around the whole page does: the one around each, 0 for none.
        self.doubtful: list[int] = [0]
        #: Open elements: tag, container and doubtful element, -1 if their text is left out.
        self.open: list[tuple[str, int, int]] = [("", 0, 0)]
        self.blocks: list[tuple[int, str, int, bool]] = []
        #: The doubtful element of each block, and of the text that is being read.
        self.doubts: list[int] = []
        self.doubt = 0
        self.text: list[str] = []
        self.linked = 0
        self.heading = False
        self.feed(html)
        self.close()
        self._end_block()
        self._settle_doubts()

    def _end_block(self) -> None:
        if self.text:
            text = " ".join("".join(self.text).split())
            if text:
                self.blocks.append((self.open[-1][1], text, self.linked, self.heading))
                self.doubts.append(self.doubt)
            self.text = []
        self.linked, self.heading = 0, False

    def _settle_doubts(self) -> None:
        """Take out the blocks of doubtful elements that hold at most half of the text."""
        size = [0] * len(self.doubtful)
        for (_, text, linked, _), doubt in zip(self.blocks, self.doubts):
            size[doubt] += max(len(text) - linked, 0)
        for at in range(len(size) - 1, 0, -1):
            size[self.doubtful[at]] += size[at]
        kept = [True]
        for at in range(1, len(size)):
            kept.append(kept[self.doubtful[at]] and 2 * size[at] > size[0])
        self.blocks = [block for block, doubt in zip(self.blocks, self.doubts) if kept[doubt]]

    def _left_out(self, tag: str, marks: str) -> tuple[bool, bool]:
        """Whether an element is left out, and whether it is if it holds little text."""
        if tag in LEFT_OUT:
            return True, False
        # The page's own header goes, that of an article holds its title.
        if tag == "header" and not any(t in ("article", "main") for t, _, _ in self.open):
            return True, False
        if marks and tag in NAMED_PARTS:
            # An article's classes tell its topics, too; one inside another can be a teaser.
            if tag in ("article", "main") and not any(t == "article" for t, _, _ in self.open):
                return not COMMENTS.isdisjoint(marks.lower().split()), False
            if names_left_out(marks):
                if names_left_out(TOPICS.sub("", marks)):
                    return True, False
                return False, tag == "form" or POSTS.isdisjoint(marks.lower().split())
        return False, tag == "form"

    def _close_to(self, tag: str, within: tuple[str, ...] | frozenset[str]) -> None:
        """Close the nearest ``tag`` and what it holds, unless ``within`` is nearer."""
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at][0] == tag:
                del self.open[at:]
                return
            if self.open[at][0] in within:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self._end_block()
            self._close_to("p", CONTAINERS)
            if tag in SIBLINGS:
                self._close_to(tag, SIBLINGS[tag])
        elif tag == "br":
            self.text.append(" ")
        if tag in VOID:
            return
        if tag == "body":
            self._close_to("head", ("html",))
        _, container, doubt = self.open[-1]
        marks = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
        if "-" in marks:  # "has-sidebar" says what stands beside this part
            marks = re.sub(r"\b(?:has|no|with|without)-[\w-]+", "", marks)
        if doubt >= 0:
            left_out, doubtful = self._left_out(tag, marks)
            if left_out:
                doubt = -1
            elif doubtful:
                self.doubtful.append(doubt)
                doubt = len(self.doubtful) - 1
        if tag in CONTAINERS:
            classes = next((v for k, v in attrs if v and k == "class"), "")
            name = ".".join([tag, *sorted({re.sub(r"\d+", "#", c) for c in classes.split()})])
            _, _, matched, inside = self.containers[container]
            if self.path is not None and not inside:
                matched = matched + 1 if matched >= 0 and self.path[matched] == name else -1
                inside = matched == len(self.path)
            self.containers.append((container, name, matched, inside))
            container = len(self.containers) - 1
        self.open.append((tag, container, doubt))

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self._end_block()
        if tag not in VOID:
            self._close_to(tag, () if tag in BLOCKS and tag != "p" else CONTAINERS)

    def handle_data(self, data: str) -> None:
        if self.open[-1][2] >= 0:
            self.text.append(data)
            self.doubt = self.open[-1][2]
            if any(tag == "a" for tag, _, _ in self.open[-3:]):
                self.linked += len(data)
            self.heading = self.heading or any(tag == "h1" for tag, _, _ in self.open[-3:])

    def best_container(self) -> tuple[int, int]:
        """The container that looks like the article, and its length of text."""
        size, headings = [0] * len(self.containers), [0] * len(self.containers)
        for container, text, linked, heading in self.blocks:
            size[container] += max(len(text) - linked, 0)
            headings[container] += heading
        inside: list[list[int]] = [[] for _ in self.containers]
        for at in range(len(self.containers) - 1, 0, -1):
            parent = self.containers[at][0]
            size[parent] += size[at]
            headings[parent] += headings[at]
            inside[parent].append(at)
        best = 0
        # Go inwards while one container has most of the text and leaves no title out.
        while inside[best] and not self.containers[best][1].startswith("article"):
            largest = max(inside[best], key=size.__getitem__)
            if size[largest] <= MOST * size[best] or headings[largest] < headings[best]:
                break
            best = largest
        return best, size[best]

    def path_to(self, container: int) -> list[str]:
        """Names of the containers from the outermost to this one."""
        names = []
        while container > 0:
            names.append(self.containers[container][1])
            container = self.containers[container][0]
        return names[::-1]

    def text_inside(self) -> str:
        """Blocks under the given path; under the page's best container if it has no such text."""
        texts = [text for container, text, _, _ in self.blocks if self.containers[container][3]]
        if not texts and self.blocks:
            best = self.best_container()[0]
            kept = [at == best for at in range(len(self.containers))]
            for at in range(best + 1, len(kept)):
                kept[at] = kept[self.containers[at][0]]
            texts = [text for container, text, _, _ in self.blocks if kept[container]]
        return "\n".join(texts)


def host_of(url: Column) -> Column:
    """Host name of a URL in lower case, without user and port; empty if there is none."""
    return F.lower(F.coalesce(F.regexp_extract(url, r"^\w[\w+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit("")))


def host_paths(pages: DataFrame) -> DataFrame:
    """The path that most pages of a host agree on: ``(host, path)``; the longer texts win ties."""
    def vote(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for host, html in zip(batch["host"], batch["html"]):
                page = PageReader(html)
                best, size = page.best_container()
                if size:
                    rows.append((host, " ".join(page.path_to(best)), size))
            yield pd.DataFrame(rows, columns=["host", "path", "size"]).astype({"size": "int64"})

    votes = (pages.where("html is not null").select(host_of(F.col("url")).alias("host"), "html")
             .mapInPandas(vote, "host string, path string, size long")
             .groupBy("host", "path").agg(F.count("*").alias("votes"), F.sum("size").alias("size")))
    return votes.groupBy("host").agg(F.max_by("path", F.struct("votes", "size", "path")).alias("path"))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Main text of every page: ``page_id, url, text``.

    Takes ``page_id``, ``url`` and ``html``; other columns are ignored.  White
    space inside a block becomes one space and blocks are joined by line feeds.
    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles
    and reader comments are left out, but not a form that holds most of the
    page's text.  A null or empty page, or one without main
    text, gives an empty text; pages without a host name vote together;
    repeated rows each get their text.
    """
    winners = stored(host_paths(pages), "host-paths").withColumnRenamed("host", "at_host")
    read = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"),
                        host_of(F.col("url")).alias("host"))

    @F.pandas_udf("string")
    def main_text(html: pd.Series, path: pd.Series) -> pd.Series:
        return pd.Series([PageReader(h, None if p is None else p.split()).text_inside()
                          for h, p in zip(html, path)], dtype=object)

    return read.join(winners, F.col("host") == F.col("at_host"), "left").select(
        "page_id", "url", main_text("html", "path").alias("text"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of all web pages and its length in characters."""
    return extract_main_text(read_table(spark, folder, "pages")).select(
        "page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
