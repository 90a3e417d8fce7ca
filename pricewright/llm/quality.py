"""Quality rules for documents, learned as an ordered list of conditions.

Simple statistics describe every text.  From labelled documents, sequential
covering (Cohen 1995) learns rules for poor text one after another: a rule
grows by the threshold that gains most, is pruned on rows it has not seen, and
the rows it covers are set aside for the next one.  The list becomes a Spark
conditional expression over the statistics, which can be read and applied without Python.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.llm.shared import bounded_sample, read_table, stored

BLANKS = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
#: Consecutive words that count as repeated when found twice in a text.
WINDOW = 8
STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
              "n_capitals", "n_stops", "n_lines", "n_echoes"]
#: What rules are made of: SQL over the statistics of a text with words.  All
#: are shares that do not drift with the length of a text.
FEATURES = {
    "word_length": "word_chars / n_words",
    "symbols_per_word": "n_symbols / n_words",
    "repeated_lines": "n_dup_lines / n_lines",
    "repeated_words": "n_repeat_words / n_words",
    "capitals": "n_capitals / word_chars",
    "stops_per_word": "n_stops / n_words",
    "echoes": "n_echoes / n_words",
}


def repeated_words(words: list[bytes]) -> int:
    """Words inside windows of ``WINDOW`` words that occur at least twice."""
    windows = len(words) - WINDOW + 1
    if windows < 2:
        return 0
    codes = np.fromiter(map(hash, words), dtype=np.int64, count=len(words)).view(np.uint64)
    value = np.zeros(windows, dtype=np.uint64)
    for i in range(WINDOW):
        value = value * np.uint64(0x9E3779B97F4A7C15) + codes[i:i + windows]
    order = np.argsort(value)
    same = value[order[1:]] == value[order[:-1]]
    if not same.any():
        return 0
    again = np.zeros(windows, dtype=bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    inside = np.zeros(len(words), dtype=bool)
    for i in range(WINDOW):
        inside[i:i + windows] |= again
    return int(inside.sum())


def describe(text: str) -> tuple[int, ...]:
    """The ``STATISTICS`` of one text; words are parted by ASCII white space.

    ``n_echoes`` counts the words that equal the word before them.
    """
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()
    lines = [line for line in text.split("\n") if line.strip(BLANKS)]
    letters = np.frombuffer(raw, dtype=np.uint8)
    return (len(words), len(text) - sum(map(text.count, BLANKS)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words),
            int(((letters >= 65) & (letters <= 90)).sum()), sum(map(text.count, ".,;:!?")),
            len(lines), sum(map(eq, words, words[1:])))


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the ``STATISTICS`` of every row; a null text has no words."""
    def compute(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = np.array([describe(t) for t in batch["text"]], dtype=np.int64)
            out = pd.DataFrame(rows.reshape(-1, len(STATISTICS)), columns=STATISTICS)
            out.insert(0, "doc_id", batch["doc_id"].to_numpy())
            yield out

    return docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")
                       ).mapInPandas(compute, "doc_id long, " + ", ".join(f"{s} long" for s in STATISTICS))


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def covers(self, rows: pd.DataFrame) -> np.ndarray:
        values = rows[self.feature].to_numpy()
        return values > self.threshold if self.above else values <= self.threshold

    def sql(self) -> str:
        return f"{FEATURES[self.feature]} {'>' if self.above else '<='} {self.threshold!r}D"


def _covered(rule: list[Condition], rows: pd.DataFrame) -> np.ndarray:
    return np.logical_and.reduce([c.covers(rows) for c in rule] or [np.ones(len(rows), bool)])


def _grow(rows: pd.DataFrame, poor: np.ndarray, cuts: int) -> list[Condition]:
    """Add the threshold with the best information gain until no good row is left."""
    rule: list[Condition] = []
    while poor.any() and not poor.all() and len(rule) < len(FEATURES):
        before = np.log2(poor.mean())
        best, gain = None, 0.0
        for feature in FEATURES:
            values = rows[feature].to_numpy()
            steps = np.unique(np.quantile(values, np.linspace(0, 1, cuts)))
            # Halfway between neighbouring values, so single outliers move a rule less.
            for threshold in ((steps[1:] + steps[:-1]) / 2).tolist():
                for above in (True, False):
                    inside = poor[values > threshold if above else values <= threshold]
                    hits = int(inside.sum())
                    if hits and hits * (np.log2(hits / len(inside)) - before) > gain:
                        best, gain = Condition(feature, above, threshold), hits * (np.log2(hits / len(inside)) - before)
        if best is None:
            break
        rule.append(best)
        inside = best.covers(rows)
        rows, poor = rows[inside], poor[inside]
    return rule


def _worth(rule: list[Condition], rows: pd.DataFrame, poor: np.ndarray) -> float:
    """Share of poor minus share of good rows among those covered."""
    inside = poor[_covered(rule, rows)]
    return 2 * inside.mean() - 1 if len(inside) else -1.0


def learn_rules(rows: pd.DataFrame, poor: np.ndarray, min_precision: float = 0.9,
                cuts: int = 33, seed: int = 7) -> list[list[Condition]]:
    """Ordered rules for the poor rows; none if no rule is precise enough."""
    rules: list[list[Condition]] = []
    rng = np.random.default_rng(seed)
    while poor.any() and not poor.all():
        growing = rng.random(len(rows)) < 2 / 3
        rule = _grow(rows[growing], poor[growing], cuts)
        checked = rows[~growing], poor[~growing]
        # Keep the beginning of the rule that does best on unseen rows.
        rule = max((rule[:n] for n in range(1, len(rule) + 1)),
                   key=lambda r: _worth(r, *checked), default=[])
        if not rule or _worth(rule, *checked) < 2 * min_precision - 1:
            break
        rules.append(rule)
        left = ~_covered(rule, rows)
        rows, poor = rows[left], poor[left]
    return rules


def verdict(rules: list[list[Condition]]) -> Column:
    """Whether a text with words is good: false at the first rule that holds."""
    if not rules:
        return F.lit(True)
    cases = " ".join(f"WHEN {' AND '.join(c.sql() for c in rule)} THEN false" for rule in rules)
    return F.expr(f"CASE {cases} ELSE true END")


def judge_quality(docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000) -> DataFrame:
    """Statistics of every document and whether it is worth keeping.

    ``docs`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and
    ``quality`` (0 poor, 1 good; nulls are ignored, and a document labelled
    twice counts as poor if one label says so).  Rules are fitted on about
    ``max_labelled`` labelled documents, less those that fail the base rule.  Returns one row per document with
    ``doc_id``, the ``STATISTICS``, ``base_failed`` (fewer than 20 words, or
    over 30 % of words in repeated windows) and ``kept``.  Null and empty texts
    have no words and fail; without labels only the base rule decides.
    """
    described = stored(text_statistics(docs), "text-statistics")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    marked = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(
        F.min("quality").alias("quality"))
    known = bounded_sample(marked, ["doc_id"], max_labelled).join(described.where(~failed), "doc_id")
    # At most the documented number of labelled rows, a few numbers each.
    rows = known.select("quality", *[F.expr(sql).alias(name) for name, sql in FEATURES.items()]).toPandas()
    rows = rows.sort_values(list(rows.columns), ignore_index=True)
    rules = learn_rules(rows, rows["quality"].to_numpy() == 0)
    return described.select("*", failed.alias("base_failed"),
                            F.when(failed, False).otherwise(verdict(rules)).alias("kept"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality verdict on all documents, with rules learned from the labels."""
    judged = judge_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         "n_repeat_words", "base_failed", "kept")
