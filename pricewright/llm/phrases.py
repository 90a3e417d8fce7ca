"""Find words that stand together more often than apart.

Phrases are counted by dynamic itemset counting (Brin et al. 1997).  The texts
are dealt into a few shards that are scanned in a circle, one at each step.
Single words count from the start.  A longer phrase begins to count as soon as
the phrases without its last and without its first word have both reached the
threshold, wherever in the circle that happens, and stops after one full cycle.
Its count is then exact, and lengths overlap instead of waiting for each other.

The steps at which phrases reached the threshold go to the tasks in an array of
fixed size, by hash.  Where two phrases share a place, a phrase may begin to
count too early, which costs time but changes no count.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricewright.llm.shared import read_table, stored
from pricewright.session import scratch_path

#: Shards in the circle.
SHARDS = 3
#: Places for the steps at which phrases reached the threshold: 16 MB.
PLACE_BITS = 24
NEVER = 255
#: Characters that tasks count at once.
TOGETHER = 1 << 22

#: Bytes as they are compared: A-Z lower-cased, tabs as blanks, and the characters that end a piece as line feeds.
BYTES = bytes(10 if chr(b) in ".,;:!?\n\x0b\x0c\r" else 32 if b == 9 else b + 32 if 65 <= b <= 90 else b
              for b in range(256))

COUNTS = "lang string, size int, phrase string, n long, start int"
COUNTS_ARROW = pa.schema([("lang", pa.string()), ("size", pa.int32()), ("phrase", pa.string()), ("n", pa.int64()),
                          ("start", pa.int32())])


def word_hashes(lang: str, words: Sequence[str]) -> np.ndarray:
    from xxhash import xxh64_intdigest

    seed = xxh64_intdigest(lang.encode())
    return np.array([xxh64_intdigest(w.encode(), seed) for w in words], dtype=np.uint64)


def longer_hashes(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Hashes of phrases from those without the last word and those of the last word."""
    mixed = (first ^ (first >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + last
    return (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


def places(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - PLACE_BITS)).astype(np.int64)


def count_texts(lang: str, texts: list[str], step: int, reached: np.ndarray, max_words: int) -> Iterator[pa.RecordBatch]:
    """Counts of the phrases that are active at ``step``, by length; length 0 counts all words."""
    data = np.frombuffer("\n".join(texts).encode().translate(BYTES), dtype=np.uint8)
    cut = data == 10
    inside = np.concatenate([[False], ~cut & (data != 32), [False]])
    starts = np.flatnonzero(inside[1:-1] & ~inside[:-2])
    if not len(starts):
        return
    ends = np.flatnonzero(inside[1:-1] & ~inside[2:]) + 1
    piece = np.cumsum(cut, dtype=np.int32)[starts]
    offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int32)
    words = pa.Array.from_buffers(pa.string(), len(starts), [
        None, pa.py_buffer(offsets), pa.py_buffer(data[inside[1:-1]])]).dictionary_encode()
    word, known = words.indices.to_numpy(), words.dictionary

    def counts(size: int, phrases: pa.Array, n: np.ndarray, start: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch([pa.array([lang] * len(n), pa.string()), pa.array(np.full(len(n), size, np.int32)),
                                phrases, pa.array(n.astype(np.int64)), pa.array(start.astype(np.int32))], COUNTS_ARROW)

    if step <= SHARDS:
        yield counts(0, pa.array([""]), np.array([len(word)]), np.array([1]))
        yield counts(1, known, np.bincount(word, minlength=len(known)), np.ones(len(known)))
    alone = word_hashes(lang, known.to_pylist())[word]
    hashes = alone
    for size in range(2, max_words + 1):
        # Entry i is about the phrase of this length that begins at word i.
        steps = reached[places(hashes)]
        last = np.maximum(steps[:-1], steps[1:]).astype(np.int32)
        active = (last < step) & (step <= last + SHARDS) & (piece[:len(last)] == piece[size - 1:])
        at = np.flatnonzero(active)
        if len(at):
            code = word[at].astype(np.int64)
            for k in range(1, size):
                _, first, code, n = np.unique(code * len(known) + word[at + k], return_index=True,
                                              return_inverse=True, return_counts=True)
            spelled = [known.take(pa.array(word[at[first] + k])) for k in range(size)]
            yield counts(size, pc.binary_join_element_wise(*spelled, " "), n, last[at[first]] + 1)
        hashes = longer_hashes(hashes[:-1], alone[size - 1:])


def frequent_phrases(docs: DataFrame, max_words: int, threshold: int) -> DataFrame:
    """``lang, size, phrase, n`` of all phrases that occur ``threshold`` times in their language.

    The row of size 0 has the number of all words of the language.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "phrase-shards")
    docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text",
                (F.monotonically_increasing_id() % SHARDS).alias("shard")).where("text is not null").write.partitionBy(
                    "shard").parquet(path)
    shards = spark.read.schema("lang string, text string, shard int").parquet(path)

    @F.pandas_udf("long")
    def place_of(lang: pd.Series, phrase: pd.Series) -> pd.Series:
        out = np.zeros(len(lang), dtype=np.int64)
        split = phrase.str.split(" ")
        for (name, _), rows in phrase.groupby([lang, split.str.len()]):
            first, *others = zip(*split[rows.index])
            hashes = word_hashes(name, first)
            for words in others:
                hashes = longer_hashes(hashes, word_hashes(name, words))
            out[rows.index] = places(hashes)
        return pd.Series(out)

    reached = np.full(1 << PLACE_BITS, NEVER, dtype=np.uint8)
    complete, running, step = [], None, 0
    while True:
        step += 1
        table = spark.sparkContext.broadcast(reached)

        def count(batches: Iterator[pa.RecordBatch], step=step, table=table) -> Iterator[pa.RecordBatch]:
            waiting: dict[str, list[str]] = {}
            length: dict[str, int] = {}
            for batch in batches:
                for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                    waiting.setdefault(lang, []).append(text)
                    length[lang] = length.get(lang, 0) + len(text)
                    if sum(length.values()) > TOGETHER:
                        lang = max(length, key=length.get)
                        del length[lang]
                        yield from count_texts(lang, waiting.pop(lang), step, table.value, max_words)
            for lang, texts in waiting.items():
                yield from count_texts(lang, texts, step, table.value, max_words)

        counted = shards.where(F.col("shard") == (step - 1) % SHARDS).select("lang", "text").mapInArrow(count, COUNTS)
        if running is not None:
            counted = counted.unionByName(running)
        counted = stored(counted.groupBy("lang", "size", "phrase").agg(
            F.sum("n").alias("n"), F.min("start").cast("int").alias("start")).where(
                (F.col("n") >= threshold) | (F.col("start") + SHARDS - 1 > step) | (F.col("size") == 0)), "phrase-counts")
        table.destroy()
        complete.append(counted.where(F.col("start") + SHARDS - 1 <= step))
        running = counted.where(F.col("start") + SHARDS - 1 > step)

        # A bit for each place whose phrase has reached the threshold: 512 maps of 4 KB at most.
        place = (place_of("lang", "phrase") + 1).alias("place")
        maps = counted.where(F.col("n") >= threshold).where(F.col("size").between(1, max_words - 1)).select(place).groupBy(
            F.bitmap_bucket_number("place").alias("map")).agg(
                F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")).collect()
        news = False
        for row in maps:
            part = reached[(row["map"] - 1) << 15:row["map"] << 15]
            new = np.unpackbits(np.frombuffer(row["bits"], np.uint8), bitorder="little").astype(bool) & (part == NEVER)
            part[new] = step
            news = news or bool(new.any())
        if step >= SHARDS and not news and running.isEmpty():
            break
    found = complete[0]
    for more in complete[1:]:
        found = found.unionByName(more)
    return found.select("lang", "size", "phrase", "n")


def collocations(docs: DataFrame, max_words: int = 3, threshold: int = 10, share: int = 50,
                 top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language whose parts occur together most often.

    Takes ``text`` and ``lang``; other columns are ignored.  Words are parted by
    blanks and tabs, A-Z is lower-cased, and phrases of two to ``max_words``
    words never cross a punctuation mark or line end.  A phrase that occurs
    ``a`` times is cut in two where ``a * a / (l * r)`` is lowest, with ``l`` and
    ``r`` the counts of its parts; that value in millionths is its ``score``, and
    the first cut wins ties.  A phrase is left out if a longer one around it
    occurs at least ``share`` percent as often.  ``n`` is the number of words in
    the language.  Equal scores are ordered by ``a``, then by phrase.

    A null text is empty, a null ``lang`` is the language ``und``, repeated rows
    count as often as they occur, and an empty table gives no phrases.
    """
    phrases = stored(frequent_phrases(docs, max_words, threshold), "phrases")
    longer = phrases.where("size >= 2").select("lang", "size", F.col("phrase"), F.col("n").alias("a"),
                                               F.split("phrase", " ").alias("words"))

    def part(begin: Column, length: Column) -> Column:
        return F.array_join(F.slice("words", begin, length), " ")

    cuts = longer.select("lang", "phrase", "a", "size", "words", F.explode(F.expr("sequence(1, size - 1)")).alias("k")).select(
        "lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("first"),
        part(F.col("k") + 1, F.col("size") - F.col("k")).alias("rest"))
    counts = phrases.where("size >= 1")
    scored = (cuts.join(counts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
              .join(counts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"]))
    # Products pass 64 bits; the quotient is a million at most.
    score = F.expr("(cast(a as decimal(16,0)) * cast(a as decimal(16,0)) * 1000000) "
                   "div (cast(l as decimal(19,0)) * cast(r as decimal(19,0)))")
    lowest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    spans = F.expr("flatten(transform(sequence(2, size - 1), m -> transform(sequence(1, size - m + 1), "
                   "i -> array_join(slice(words, i, m), ' '))))")
    around = longer.where("size > 2").select("lang", F.explode(spans).alias("phrase"), F.col("a").alias("longer")).groupBy(
        "lang", "phrase").agg(F.max("longer").alias("longer"))
    kept = lowest.join(around, ["lang", "phrase"], "left").where(
        F.coalesce(100 * F.col("longer") < share * F.col("a"), F.lit(True)))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = kept.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    words = phrases.where("size = 0").select("lang", "n")
    return best.join(words, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 closest phrases of each language over all documents."""
    return collocations(read_table(spark, folder, "documents"))
