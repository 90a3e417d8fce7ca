"""Corpus operators against brute-force versions, on small rows with odd cases.

All texts here are made up for the tests.
"""

from __future__ import annotations

import json
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricewright.llm import (decontamination, extraction, language, licenses, lines, packing, quality, simhash,
                             toolcalls, wavelet)
from pricewright.llm.shared import bounded_sample, connected_components
from pricewright.llm.tokens import WordwiseEncoder

LONG = "alpha beta gamma delta " * 20_000
LINE = "This line of more than forty characters stands in many documents."
DOCS = "doc_id long, text string, n int, sequence_id string, n_lines string, lang string"


def blanks_split(text):
    return [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]


@pytest.fixture(scope="module")
def docs(spark):
    rnd = random.Random(5)
    vocabulary = ["".join(rnd.choice("abcdeghilmnorstu") for _ in range(rnd.randint(2, 8))) for _ in range(300)]
    texts = [" ".join(rnd.choice(vocabulary) for _ in range(rnd.randint(1, 80))) for _ in range(40)]
    texts += [None, "", " \n\n ", "...", "É Σ ß 漢字", LONG, texts[0], texts[0] + " end", texts[1], texts[1]]
    texts += [f"{vocabulary[i]} first\n  {LINE.upper() if i % 2 else LINE}\t\nlast\n" for i in range(7)]
    rows = [(i, t, i, "x", "y", "en") for i, t in enumerate(texts)]
    rows += [rows[3], (None, "no number here", 1, "x", "y", None)]
    return spark.createDataFrame(rows, DOCS).repartition(5).cache()


@pytest.fixture(scope="module")
def rows(docs):
    return [(r.doc_id, r.text) for r in docs.collect()]


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name, spaced", [("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)])
def test_wordwise_ids_equal_those_of_whole_texts(name, spaced):
    rnd = random.Random(1)
    parts = ["a", "B'll", " ", "  ", "\n", "\t", "É", "é", "Σ", "12", "!?", " ", "漢字", "<|endoftext|>",
             "_", " \n", "\x1c", "ß", "\r\n", "\x01", "word", "Words."]
    texts = ["".join(rnd.choice(parts) for _ in range(rnd.randint(0, 12))) for _ in range(5000)]
    encoder = WordwiseEncoder(tokenizer(name), spaced)
    whole = encoder.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    assert list(encoder.encode(texts)) == [np.array(e.ids, "<u4").tobytes() for e in whole]


def test_packing_places_every_token_once(docs, rows):
    out = packing.pack_documents(docs, tokenizer("word_bpe_49k.json"), room=64).toPandas()
    out = out.sort_values(["sequence_id", "offset"])
    ends = out.groupby("sequence_id")["length"].cumsum()
    assert (ends - out["length"] == out["offset"]).all() and ends.max() <= 64
    assert out.groupby("sequence_id")["length"].sum().mean() > 60
    encoder = WordwiseEncoder(tokenizer("word_bpe_49k.json"), False)
    expected = Counter()
    for (doc_id, _), ids in zip(rows, encoder.encode([t or "" for _, t in rows])):
        ids += np.uint32(1).tobytes()
        for at in range(0, len(ids), 256):
            expected[doc_id, at // 4, zlib.crc32(ids[at:at + 256]), len(ids) // 4] += 1
    found = Counter((None if r.doc_id != r.doc_id else int(r.doc_id), r.start, r.ids_crc32, r.doc_tokens)
                    for r in out.itertuples())
    assert found == expected


def test_histogram_packing_uses_every_piece():
    counts = {2048: 3, 1500: 2, 700: 5, 548: 2, 100: 40, 1: 7}
    patterns = packing.pack_histogram(counts, 2048)
    used = Counter()
    for times, lengths in patterns:
        assert times > 0 and sum(lengths) <= 2048
        used.update({length: times * n for length, n in Counter(lengths).items()})
    assert used == counts and packing.pack_histogram({}, 2048) == []


def test_token_shards_return_what_was_written(spark, docs, rows, tmp_path):
    path = str(tmp_path / "shards")
    wavelet.write_token_shards(docs, path, tokenizer("byte_bpe_50k.json"), end_id=2, shard_tokens=500)
    out = sorted(wavelet.read_token_shards(spark, path).collect(), key=lambda r: r.start)
    encoder = WordwiseEncoder(tokenizer("byte_bpe_50k.json"), True)
    ids = [i + np.uint32(2).tobytes() for i in encoder.encode([t or "" for _, t in rows])]
    expected = Counter((doc_id, len(i) // 4, zlib.crc32(i)) for (doc_id, _), i in zip(rows, ids))
    assert Counter((r.doc_id, r.n_tokens, r.ids_crc32) for r in out) == expected
    assert [r.start for r in out] == np.cumsum([0] + [r.n_tokens for r in out])[:-1].tolist()
    numbers = [-1 if r.doc_id is None else r.doc_id for r in out]
    assert numbers == sorted(numbers)


@pytest.mark.parametrize("size", [0, 1, 511, 512, 513, 3000])
def test_wavelet_matrix_answers_like_a_list(size):
    ids = np.random.default_rng(size).integers(0, 37, size)
    matrix = wavelet.WaveletMatrix.of(ids, 6)
    assert matrix.ids().tolist() == ids.tolist()
    for at in range(0, size, 97):
        assert matrix.access(at) == ids[at]
        assert matrix.count(int(ids[at]), 5, at) == (ids[5:at] == ids[at]).sum()
    for value in (0, 17, 36, 40, 99):
        places = np.flatnonzero(ids == value).tolist()
        assert matrix.count(value) == len(places)
        assert [matrix.occurrence(value, n) for n in range(min(len(places), 9))] == places[:9]
        assert matrix.occurrence(value, len(places)) == -1


def test_simhash_groups_equal_brute_force(docs, rows):
    import xxhash

    def brute(text):
        words = blanks_split(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = np.array([brute(t) for _, t in rows], dtype=np.uint64)
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 3
    near |= np.array([[a == b and a is not None for b, _ in rows] for a, _ in rows])
    label = np.array([10**9 if i is None else i for i, _ in rows])
    while not (label == (new := np.array([label[n].min() for n in near]))).all():
        label = new
    expected = Counter((i, f"{p:016x}", None if c == 10**9 else int(c)) for (i, _), p, c in zip(rows, prints, label))
    assert Counter(map(tuple, simhash.near_duplicates(docs).collect())) == expected


def test_simhash_links_survive_long_posting_lists(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 4)
    rnd = random.Random(3)
    base = rnd.getrandbits(62)
    prints = {base ^ (1 << rnd.randrange(62)) ^ (1 << rnd.randrange(62)) for _ in range(60)}
    prints |= {rnd.getrandbits(62) for _ in range(60)}
    nodes = sorted(prints)
    found = connected_components(simhash.near_links(spark.createDataFrame(
        [(p, n) for n, p in enumerate(nodes)], "fp long, node long"))).collect()
    label = list(range(len(nodes)))
    for _ in nodes:
        label = [min(label[j] for j in range(len(nodes)) if (nodes[i] ^ nodes[j]).bit_count() <= 3)
                 for i in range(len(nodes))]
    assert {r.node: r.component for r in found} == {i: c for i, c in enumerate(label) if c != i}


def test_one_document_of_each_group_stays(docs):
    kept = simhash.keep_one_per_group(docs)
    groups = {r.doc_id: r.component_id for r in simhash.near_duplicates(docs).collect() if r.doc_id is not None}
    assert kept.columns == docs.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter({*groups.values(), None})


def test_line_dedup_equals_brute_force(docs, rows):
    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\f\r"))

    holders = {}
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if doc_id is not None:
                holders.setdefault(key(line), set()).add(doc_id)
    expected = Counter()
    for doc_id, text in rows:
        parts = (text or "").split("\n")
        kept = [p for p in parts if doc_id is None or len(key(p)) < 40 or len(holders[key(p)]) < 5
                or doc_id == max(holders[key(p)])]
        expected[doc_id, None if text is None else "\n".join(kept), len(parts), len(parts) - len(kept)] += 1
    out = lines.drop_repeated_lines(docs)
    assert set(out.columns) == {*docs.columns, "n_dropped"}
    assert Counter((r.doc_id, r.text, r.n_lines, r.n_dropped) for r in out.collect()) == expected
    assert sum(k[3] for k in expected) == 6


def test_line_index_numbers_are_minimal_and_perfect():
    keys = np.unique(np.random.default_rng(2).integers(0, 1 << 63, 5000).astype(np.uint64))
    index = lines.LineIndex.of(keys)
    assert sorted(index.numbers(keys)) == list(range(len(keys)))
    assert lines.LineIndex.of(keys[:0]).numbers(keys[:2]).tolist() == [-1, -1]


def test_contamination_equals_brute_force(spark, docs, rows):
    texts = dict(rows)
    passage = " ".join(texts[2].split()[:25])
    items = [(1, passage), (2, passage.upper() + "!"), (10, "first"), (11, "no such thing"), (12, None), (13, "?!"),
             (None, "last"), (14, "gamma delta alpha beta"), (15, texts[5])]

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    windows = {}
    for item, text in items:
        w = words(text)
        for at in range(max(len(w) - 9, 1) if w and item is not None else 0):
            windows.setdefault(tuple(w[at:at + 10]), set()).add(str(item))
    expected = Counter()
    for doc_id, text in rows:
        w, hit, held = words(text), set(), set()
        for n in {len(k) for k in windows}:
            for at in range(len(w) - n + 1):
                if (k := tuple(w[at:at + n])) in windows:
                    hit.update(range(at, at + n))
                    held |= windows[k]
        expected[doc_id, len(w), len(hit), len(held), tuple(sorted(held)), bool(hit)] += 1
    table = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.contamination(docs, table).collect()
    assert Counter((r.doc_id, r.n_words, r.n_hit, r.n_items, tuple(r.item_ids), r.contaminated)
                   for r in found) == expected
    clean = decontamination.remove_contaminated(docs, table)
    bad = {k[0] for k in expected if k[5]} - {None}
    assert clean.columns == docs.columns and {r.doc_id for r in clean.collect()} == {i for i, _ in rows} - bad


def test_languages_are_told_apart(spark):
    rnd = random.Random(9)
    sounds = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ung", "ein", "ö"], "cc": ["что", "это", "не", "ма"]}
    rows = [(" ".join("".join(rnd.choices(s, k=3)) for _ in range(12)), lang) for lang, s in sounds.items()
            for _ in range(60)]
    learned = language.learn_prototypes(spark.createDataFrame(rows[::2] + [(None, "aa"), ("x", None)],
                                                              "text string, lang string"))
    odd = [(None, None), ("", None), ("12 ...", None), (rows[0][0] * 9000, "aa")]
    out = language.identify_language(spark.createDataFrame(
        [(t, lang, "old") for t, lang in rows[1::2] + odd], "text string, lang string, score string"), learned)
    found = out.collect()
    assert out.columns == ["text", "lang", "lang_pred", "score"]
    assert all(r.lang_pred == (r.lang or "und") and 0 <= r.score <= 1 for r in found)
    untrained = language.identify_language(out.select("text"), {}).select("lang_pred").distinct().collect()
    assert [r.lang_pred for r in untrained] == ["und"]


def test_only_texts_without_letters_have_no_language(spark):
    learned = {"aa": np.ones(language.DIMENSIONS), "bb": -np.ones(language.DIMENSIONS)}
    texts = ["a", "A.", "1 a", " é", "漢", "ab", "", " ", "1.", None]
    out = language.identify_language(spark.createDataFrame([(t,) for t in texts], "text string"), learned).collect()
    assert {r.text: r.lang_pred == "und" for r in out} == {
        t: not any(c.isalpha() for c in t or "") for t in texts}


def test_copies_of_a_text_do_not_sway_its_language(spark):
    texts = spark.range(2000).selectExpr("concat('text ', sha2(string(id), 256)) as text", "'aa' as lang")
    # The text that a sample takes first.
    common = texts.orderBy(F.pmod(F.xxhash64("text", "lang"), F.lit(1 << 30))).limit(1)
    copied = texts.unionByName(common.crossJoin(spark.range(1000)).drop("id")).cache()
    once, often = (language.learn_prototypes(df)["aa"] for df in (texts, copied))
    assert np.allclose(once, often)
    drawn = bounded_sample(copied, ["text", "lang"], 200)
    assert 140 < drawn.count() < 260 and drawn.join(common, "text").count() == 1


def test_every_letter_has_one_trigram(monkeypatch):
    text = "One, two  and\nthree"
    profiler = language.TrigramProfiler()
    a, b, c = profiler.places
    codes = [profiler.symbols[ord(x)] for x in f" {text.lower()} "]
    expected = sum(a[x].astype(int) * b[y] * c[z] for x, y, z in zip(codes, codes[1:], codes[2:]) if y)
    for chunk in (1, 4, 5, 1000):
        monkeypatch.setattr(language, "CHUNK", chunk)
        assert np.allclose(profiler.vectors(["x", text])[1], expected / np.linalg.norm(expected), atol=1e-6)


def test_quality_rules_find_the_poor_texts(spark):
    rnd = random.Random(4)
    good = [" ".join(rnd.choice(["tree", "house", "river", "walks", "slowly"]) + str(rnd.randrange(99))
                     for _ in range(50)) for _ in range(200)]
    poor = [" | ".join(text.split()) for text in good[:80]]
    texts = good + poor + [None, "", "too short", "one two three four five six seven eight nine " * 9, LONG]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 200)) for i in range(0, 280, 2)] + [(None, 1), (1, None), (0, 1)],
                                   "doc_id long, quality int")
    out = {r.doc_id: r for r in quality.judge_quality(docs, labels).collect()}
    assert all(out[i].kept == (i < 200) for i in range(280))
    assert [out[i].base_failed for i in range(280, 285)] == [True] * 5
    plain = quality.judge_quality(docs, labels.limit(0)).collect()
    assert all(r.kept != r.base_failed for r in plain)


def test_quality_rules_find_words_repeated_in_a_row(spark):
    # Made-up texts: the poor ones say every word six times, like broken machine output.
    rnd = random.Random(6)
    plain = [["".join(rnd.choices("abdegilmnorstu", k=rnd.randint(2, 8))) for _ in range(60)] for _ in range(240)]
    texts = [" ".join(w for w in words for _ in range(6 if i < 40 else 1)) for i, words in enumerate(plain)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i >= 40)) for i in range(0, 240, 2)], "doc_id long, quality int")
    out = quality.judge_quality(docs, labels).collect()
    assert not any(r.base_failed for r in out) and all(r.kept == (r.doc_id >= 40) for r in out)


@pytest.mark.parametrize("text", ["a b c d e f g h i " * 3, "a b c d e f g h x a b c d e f g h", "a " * 30, "a b", ""])
def test_repeated_words_equal_brute_force(text):
    words = text.encode().split()
    count = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    inside = {i + k for i in range(len(words) - 7) if count[tuple(words[i:i + 8])] > 1 for k in range(8)}
    assert quality.repeated_words(words) == len(inside)


def test_main_text_leaves_out_what_stands_around_it(spark):
    page = ("<html><head><title>T</title></head><body class='has-sidebar'><header>Site</header><nav>Menu</nav>"
            "<div class='cookie-notice'>We use cookies</div><div id=wrap><div class='post post-{n}'>"
            "<h1>Head &amp; shoulders</h1><p>One<br>two  <b>three</b><p>Four&nbsp;five"
            "<form>Sign up</form><script>var x='</p>';</script><aside>Side</aside><ul><li>six<li>seven</ul>"
            "<div class=ad-box>Buy</div><section class='comments'><p>Nice post, thank you very much</p></section></div>"
            "<div class=sidebar><p>More to read in this place, again and again</p></div></div><footer>End</footer>")
    text = "Head & shoulders\nOne two three\nFour five\nsix\nseven"
    rows = [(n, f"https://User@Example.com:80/{n}", page.replace("{n}", str(n)), "x") for n in range(5)]
    rows += [(5, None, None, "x"), (6, "http://a.example/", "", "x"), (7, "nothing", "only words", "x"),
             (8, "http://a.example/", "<div>" * 3000 + "deep", "x"), rows[0]]
    out = extraction.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string"))
    found = sorted((r.page_id, r.text) for r in out.collect())
    assert found == sorted([(n, text) for n in (0, *range(5))] + [(5, ""), (6, ""), (7, "only words"), (8, "deep")])


@pytest.mark.parametrize("around", [
    "<article class='post category-social'>{}</article>", "<article class='post tag-search'>{}</article>",
    "<main id=search-result>{}</main>", "<div class='post hentry category-social'>{}</div>",
    "<div class='tag-menu'>{}</div>", "<form id=aspnetForm><div class=page>{}</div></form>",
    "<form><article class='category-banner'>{}</article><form>Find</form></form>"])
def test_main_text_stays_in_elements_named_like_other_parts(around):
    article = "<h1>Title</h1><p>A text of some length, as articles have.<form>Sign up</form><div class=share>Share</div>"
    page = "<body><nav>Menu</nav><ul class='category-menu'><li>Shoes</ul>" + around.format(article) + "<p class=ad>Buy"
    assert extraction.PageReader(page).text_inside() == "Title\nA text of some length, as articles have."


def test_main_text_of_several_posts_has_no_comments():
    # Made-up posts and comments.
    posts = "".join(f"<article class='post category-{c}'><p>Post on {c}</article>" for c in ("social", "ads", "food"))
    page = f"<div>{posts}<article class=comment><p>I have read it all and liked it very much</article></div>"
    assert extraction.PageReader(page).text_inside() == "Post on social\nPost on ads\nPost on food"


def test_licences_are_named_by_their_longest_rule(spark):
    mit = " ".join(licenses.SENTENCES[s] for s in ("mit-grant", "mit-condition"))
    bsd = "\n * ".join(licenses.SENTENCES[s] for s in ("bsd-grant", "bsd-source", "bsd-binary")).replace(", ", ",\n * ")
    cases = [("MIT License\n\n" + mit, ["MIT"], []), (bsd, ["BSD-2-Clause"], []),
             ("some words\nReleased under the MIT License.\nLicensed under CC BY-NC 4.0.", ["MIT", "CC-BY-NC-4.0"], []),
             (licenses.SENTENCES["bsd-source"], [], ["bsd-source"]), ("A licence to bake.", [], []),
             (None, [], []), ("", [], []), (LONG, [], [])]
    docs = spark.createDataFrame([(t, n, "old") for n, (t, _, _) in enumerate(cases)], "text string, n int, licenses string")
    out = licenses.scan_licenses(docs).orderBy("n").collect()
    assert [(r.licenses, r.unmatched_sentences) for r in out] == [(a, b) for _, a, b in cases]
    assert all(re.search(licenses.CUES, s) for s in licenses.SENTENCES.values() if "License" in s)


def test_licences_need_their_whole_sentences(spark):
    grant = "This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} as\n" \
            " * published by the Free Software Foundation;\n * either version {} of the License, or (at your option)\n" \
            " * any later version."
    mpl = licenses.SENTENCES["mpl-grant"]
    cases = [("Our license.\n\n2.0.\n\nNew things", []), ("Under the Eclipse Public License, v. 2.0.", []),
             (mpl.replace("2.0", "1.1") + " See the license. 2.0. End", []), (mpl.upper() + " If a copy is missing", ["MPL-2.0"]),
             ("/* " + mpl.replace("Mozilla ", "Mozilla\n * ").replace("v. ", "v.\n * ") + " */", ["MPL-2.0"]),
             (grant.format("library", "Library General Public License", "2"), []),
             (grant.format("program", "General Public License", "2"), ["GPL-2.0-or-later"]),
             (grant.format("program", "General Public License", "3"), ["GPL-3.0-or-later"]),
             (grant.format("library", "Lesser General Public License", "2.1"), ["LGPL-2.1-or-later"])]
    docs = spark.createDataFrame([(t, n) for n, (t, _) in enumerate(cases)], "text string, n int")
    assert [r.licenses for r in licenses.scan_licenses(docs).orderBy("n").collect()] == [names for _, names in cases]
    assert all(len(re.split(licenses.SENTENCE_END, text)) == 1 for text in licenses.SENTENCES.values())


def test_tool_calls_are_linked_ordered_and_checked(spark):
    # Made-up calls: c cites b, b cites a; d and e cite each other.
    calls = spark.createDataFrame([
        (1, 5, "c", "get", '{"key": {"$from": "b"}}'), (1, 3, "b", "get", '{"key": {"$from": "a"}, "n": 2}'),
        (1, 1, "a", "get", '{"n": "two", "key": "k", "z": null}'), (1, 1, "a", "get", '{"n": "two", "key": "k", "z": null}'),
        (2, 1, "d", "get", '{"key": {"$from": "e"}}'), (2, 2, "e", "get", '{"key": {"$from": "d"}}'),
        (3, 1, "a", "get", '{"n": 1}'), (3, 2, "f", "none", "{}"), (3, 3, "g", "get", "[1]"), (3, 4, "h", "get", None),
        (None, 1, "a", "get", "{}")], "conv_id long, turn long, call_id string, tool string, arguments string")
    results = spark.createDataFrame([(1, 2, "a", "A"), (1, 2, "a", "A"), (1, 4, "b", None), (3, 9, "lost", "L")],
                                    "conv_id long, turn long, call_id string, content string")
    tools = spark.createDataFrame([("get", "key", "string", True), ("get", "n", "integer", False)],
                                  "tool string, name string, type string, required boolean")
    out = {(r.conv_id, r.call_id): r for r in toolcalls.link_tool_calls(calls, results, tools).collect()}
    assert {k: (r.level, r.status, r.problems) for k, r in out.items()} == {
        (1, "a"): (0, "linked", ["type of n", "unknown z"]), (1, "b"): (1, "linked", []), (1, "c"): (2, "unanswered", []),
        (2, "d"): (-1, "unanswered", []), (2, "e"): (-1, "unanswered", []),
        (3, "a"): (0, "unanswered", ["missing key"]), (3, "f"): (0, "unanswered", ["unknown tool"]),
        (3, "g"): (0, "unanswered", ["not a JSON object"]), (3, "h"): (0, "unanswered", ["not a JSON object"]),
        (3, "lost"): (0, "orphan", [])}
    assert out[1, "a"].message == '{"arguments":{"key":"k","n":"two","z":null},"id":"a","name":"get","result":"A"}'
    assert toolcalls.link_tool_calls(calls.limit(0), results.limit(0), tools.limit(0)).count() == 0


def test_real_forms_of_licences_are_known(spark):
    known = licenses.SENTENCES
    bsd = "\n".join(f"{i}. {known[s]}" for i, s in enumerate(("bsd-source", "bsd-binary", "bsd-endorse"), 1))
    grant = "This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU {} as\n" \
            "published by the Free Software Foundation, either version 3 of the\nLicense, or (at your option) any later version."
    cases = [(known["bsd-grant"] + "\n\n" + bsd.replace("<name>", name), ["BSD-3-Clause"])
             for name in ("the copyright holder", "Example Inc.", "the University of\n * Somewhere, Ltd.")]
    cases += [
        ("This is free and unencumbered software released into the public domain.\n\nAnyone is free to copy", ["Unlicense"]),
        (grant.format("Affero General Public License"), ["AGPL-3.0-or-later"]),
        (grant.format("Lesser General Public License"), ["LGPL-3.0-or-later"]),
        ("      GNU AFFERO GENERAL PUBLIC LICENSE\n         Version 3, 19 November 2007\n\n Copyright", ["AGPL-3.0"]),
        ("2. Grant of Copyright License. " + known["apache-copyright"].replace(" a perpetual", " a\n      perpetual"), ["Apache-2.0"]),
        ("// SPDX-License-Identifier: MIT\n#include <x>", ["MIT"]), ("# spdx-license-identifier: Unknown-1", []),
        ("/* SPDX-License-Identifier: (gpl-2.0-only OR BSD-3-Clause) */\r\nint x;", ["BSD-3-Clause", "GPL-2.0-only"]),
        ("SPDX-License-Identifier:", []), ("Released under the MIT License.\nSPDX-License-Identifier: MIT", ["MIT"])]
    docs = spark.createDataFrame([(t, n) for n, (t, _) in enumerate(cases)], "text string, n int")
    assert [r.licenses for r in licenses.scan_licenses(docs).orderBy("n").collect()] == [names for _, names in cases]


CALLS = "conv_id long, turn long, call_id string, tool string, arguments string"
RESULTS = "conv_id long, turn long, call_id string, content string"


def test_identifiers_that_are_used_again_keep_every_call(spark):
    # Made-up calls that number their identifiers anew; turn 2500 lies in another range of turns.
    calls = spark.createDataFrame([
        (1, 1, "call_0", "get", '{"key": "first"}'), (1, 3, "call_0", "get", '{"key": {"$from": "call_0"}}'),
        (1, 3, "call_1", "get", '{"key": {"$from": "call_0"}}'), (1, 2500, "call_0", "get", '{"key": "last"}'),
        (1, None, "n", "get", '{"key": "k"}')], CALLS)
    results = spark.createDataFrame([
        (1, 2, "call_0", "A"), (1, 4, "call_0", "B"), (1, 4, "call_0", "C"), (1, 2499, "call_1", "D"),
        (1, 9000, "call_0", "E"), (1, None, "n", "F"), (1, None, "none", "G")], RESULTS)
    tools = spark.createDataFrame([("get", "key", "string", True)], "tool string, name string, type string, required boolean")
    out = toolcalls.link_tool_calls(calls, results, tools).collect()
    found = sorted((r.call_id, r.turn or 0, json.loads(r.message).get("result"), r.level, r.status) for r in out)
    assert found == [("call_0", 1, "A", 0, "linked"), ("call_0", 3, "B", 1, "linked"), ("call_0", 3, "C", 1, "linked"),
                     ("call_0", 2500, "E", 0, "linked"), ("call_1", 3, "D", 2, "linked"), ("n", 0, "F", 0, "linked"),
                     ("none", 0, "G", 0, "orphan")]


def test_long_chains_of_citations_need_no_rounds(spark, monkeypatch):
    # Made-up calls, each citing the one before.
    calls = spark.createDataFrame([(1, i, f"c{i}", "get", f'{{"key": {{"$from": "c{i - 1}"}}}}') for i in range(1000)], CALLS)
    written = []
    store = toolcalls.stored
    monkeypatch.setattr(toolcalls, "stored", lambda df, purpose: written.append(purpose) or store(df, purpose))
    out = toolcalls.link_tool_calls(calls, spark.createDataFrame([], RESULTS), spark.createDataFrame(
        [("get", "key", "string", True)], "tool string, name string, type string, required boolean"))
    assert out.where("level = turn").count() == 1000 and written == ["calls", "citations", "citations"]


def test_equal_json_values_have_one_form(spark):
    forms = [(['100', '1e2', '100.0', '1.0E+2', '0.1e3'], '100'), (['0.00000015', '1.5e-7', '15e-8'], '0.00000015'),
             (['-1.5', '-15e-1', '-0.15e1'], '-1.5'), (['0', '0.0', '0e5', '-0.0'], '0'), (['1e21'], '1' + '0' * 21),
             (['12345678.5', '1.23456785e7'], '12345678.5'),
             (['{"b": [1e1, "1.0 \\" 1E5"], "a": 2.50}'], '{"a":2.5,"b":[10,"1.0 \\" 1E5"]}'), (['{', ''], None),
             (['{"long": "' + 'x\\n' * 50000 + '", "n": 1e0}'], '{"long":"' + 'x\\n' * 50000 + '","n":1}')]
    rows = spark.createDataFrame([(text, want) for texts, want in forms for text in texts], "text string, want string")
    out = rows.select("text", "want", toolcalls.canonical_json(F.col("text")).alias("got")).collect()
    assert [(r.text[:40], r.got[:80]) for r in out if r.got and r.got != r.want] == []
    assert all((r.got is None) == (r.want is None) for r in out)


def test_empty_tables_give_empty_results(spark, docs, tmp_path):
    none = docs.limit(0)
    items = spark.createDataFrame([], "item_id long, text string")
    path = str(tmp_path / "none")
    wavelet.write_token_shards(none, path, tokenizer("byte_bpe_50k.json"), end_id=2)
    results = [packing.pack_documents(none, tokenizer("word_bpe_49k.json")), wavelet.read_token_shards(spark, path),
               simhash.near_duplicates(none), simhash.keep_one_per_group(none), lines.drop_repeated_lines(none),
               decontamination.contamination(none, items), language.keep_identified(none),
               quality.judge_quality(none, spark.createDataFrame([], "doc_id long, quality int")),
               extraction.extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")),
               licenses.scan_licenses(none)]
    assert [r.count() for r in results] == [0] * len(results)
    assert decontamination.contamination(docs, items).where("contaminated").count() == 0


def test_fingerprints_without_an_id_still_link_groups(spark, monkeypatch):
    # Bits 0 and 0b111111 are only linked through 0b111, which no document with an id has.
    rows = [(5, 0), (None, 0b111), (3, 0b111111), (9, 1 << 40 | 1 << 50 | 1 << 60 | 0b11 << 20)]
    monkeypatch.setattr(simhash, "fingerprints", lambda docs, shingle: spark.createDataFrame(rows, "doc_id long, fp long"))
    out = {r.doc_id: r.component_id for r in simhash.near_duplicates(spark.range(1)).collect()}
    assert out == {5: 3, None: 3, 3: 3, 9: 9}


def test_language_stage_keeps_texts_when_no_language_is_known(spark):
    rows = [(1, "plain words", None), (2, "...", None), (3, None, None), (4, "É", None)]
    kept = language.keep_identified(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert sorted(r.doc_id for r in kept.collect()) == [1, 4]


def test_language_stage_corrects_labels(spark):
    texts = {"en": "the house and the garden were with the other things ", "de": "das haus und der garten waren nicht schlecht "}
    rows = [(i, texts[lang] * 3 + str(i), lang) for i in range(20) for lang in texts]
    rows += [(100, texts["de"] * 4, None), (101, "123", "en")]
    kept = language.keep_identified(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert kept.columns == ["doc_id", "text", "lang"] and kept.count() == 41
    assert kept.where("doc_id = 100").first().lang == "de"


def test_columns_named_like_inner_ones_are_kept(spark):
    text = " ".join(f"word{i}" for i in range(40))
    docs = spark.createDataFrame([(1, text, 1, 2, 3, 4), (2, text, 1, 2, 3, 4)],
                                 "doc_id long, text string, guess int, left_lines int, known_id int, found_id int")
    items = spark.createDataFrame([("a", "quite other words")], "item_id string, text string")
    prototypes = language.learn_prototypes(docs.withColumn("lang", F.lit("en")))
    for out, rows in ((language.identify_language(docs, prototypes), 2), (lines.drop_repeated_lines(docs), 2),
                      (simhash.keep_one_per_group(docs), 1), (decontamination.remove_contaminated(docs, items), 2)):
        found = out.collect()
        assert len(found) == rows and {(r.guess, r.left_lines, r.known_id, r.found_id) for r in found} == {(1, 2, 3, 4)}


@pytest.mark.parametrize("part", ["<h2 id='search'>Search</h2>", "<h3 id='related-work'>Related work</h3>",
                                  "<p>Only <span class='share'>30 percent</span> came.</p>"])
def test_headings_and_words_are_not_parts_of_the_page(part):
    page = f"<html><body><article><p>{'Some words. ' * 9}</p>{part}</article></body></html>"
    assert re.sub("<.*?>", "", part) in extraction.PageReader(page).text_inside()


def test_one_long_odd_page_does_not_outvote_its_host(spark):
    page = ("<html><body><div class='top'>Site name</div><article class='story'><h1>Title</h1><p>Many words of article {} that say what is new.</p>"
            "</article><div class='more'>Other stories</div></body></html>")
    pages = [(i, "https://site.example/a", page.format(i)) for i in range(20)]
    pages.append((99, "https://site.example/b", f"<html><body><p>{'One long page. ' * 900}</p><p>End.</p></body></html>"))
    out = extraction.extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string"))
    texts = {r.page_id: r.text for r in out.collect()}
    assert all(texts[i] == f"Title\nMany words of article {i} that say what is new." for i in range(20)) and texts[99].endswith("End.")
