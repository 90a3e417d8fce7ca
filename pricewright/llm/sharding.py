"""Shuffle documents uniformly into shards of exact sizes.

A uniform shuffle decides how many rows every stored partition sends to every
shard.  These numbers form a matrix whose sums are the partition sizes and the
shard sizes, and they are drawn exactly as a random permutation would make them
(Gustedt 2008).  Each partition then permutes its rows to hand them out, the
rows are exchanged, and each shard permutes what it got.

No task needs the whole matrix.  Halving the partitions again and again leads to
each of them, and every halving draws its numbers from a seed of its own, so all
tasks agree on them and a repeated task draws the same ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricewright.llm.shared import read_table, stored

#: Rows that one task permutes within a shard, on average.
BLOCK_ROWS = 1 << 14


def hypergeometric(rng: np.random.Generator, good: int, bad: int, draws: int) -> int:
    """How many of ``draws`` items taken at random from ``good + bad`` are good.

    NumPy's own draw ends at a billion items.  This one turns one random number
    into a count through the distribution around its mode; what lies over twelve
    standard deviations away is less likely than a double can tell.
    """
    low, high = max(0, draws - bad), min(draws, good)
    if low == high:
        return low
    total = good + bad
    mode = (draws + 1) * (good + 1) // (total + 2)
    reach = 40 + int(12 * (draws * (good / total) * (bad / total) * ((total - draws) / total)) ** 0.5)
    low, high = max(low, mode - reach), min(high, mode + reach)
    n = np.arange(low, high, dtype=np.float64)
    steps = np.log(good - n) + np.log(draws - n) - np.log(n + 1) - np.log(bad - draws + n + 1)
    logs = np.concatenate([[0.0], np.cumsum(steps)])
    below = np.cumsum(np.exp(logs - logs.max()))
    return low + int(np.searchsorted(below, rng.random() * below[-1], side="right"))


def first_half(seed: int, begin: int, end: int, rows: int, places: tuple[int, ...]) -> tuple[int, ...]:
    """Of the free places in each shard, those that the first half of partitions ``begin .. end`` fills.

    ``rows`` is the number of rows in that half.
    """
    rng, rest, filled = np.random.default_rng([seed, begin, end]), sum(places), []
    for free in places:
        filled.append(hypergeometric(rng, free, rest - free, rows))
        rows, rest = rows - filled[-1], rest - free
    return tuple(filled)


def rows_to_shards(sizes: np.ndarray, part: int, shard_sizes: list[int], seed: int) -> tuple[int, ...]:
    """Rows that partition number ``part`` sends to each shard: its row of the matrix."""
    ends = np.concatenate([[0], np.cumsum(sizes)])
    begin, end, places = 0, len(sizes), tuple(shard_sizes)
    while end - begin > 1:
        middle = (begin + end) // 2
        first = first_half(seed, begin, end, int(ends[middle] - ends[begin]), places)
        if part < middle:
            places, end = first, middle
        else:
            places, begin = tuple(a - b for a, b in zip(places, first)), middle
    return places


def shuffle_into_shards(docs: DataFrame, shards: int, seed: int = 42) -> DataFrame:
    """All rows of ``docs`` with the ``shard`` and the ``slot`` that a uniform shuffle gives them.

    Shards are numbered from 0 and their row counts differ by at most one; slots
    count from 0 without gaps in each shard.  Every order of the rows is equally
    likely, whatever they hold, so nulls, ties and repeated rows are rows like
    any other.  Columns of ``docs`` named ``shard`` or ``slot`` are replaced; an
    empty table stays empty.
    """
    # The high bits of the place number the stored partition, the low 33 bits the row in it.
    placed = stored(docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("place")), "placed")
    counts = sorted(placed.groupBy(F.shiftright("place", 33).alias("part")).count().collect())
    parts, sizes = [r["part"] for r in counts], np.array([r["count"] for r in counts], dtype=np.int64)
    total = int(sizes.sum())
    shard_sizes = [total // shards + (s < total % shards) for s in range(shards)]

    @F.pandas_udf("int")
    def shard_of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        dealt, dealt_part = None, None
        for places in batches:
            place = places.to_numpy()
            part, out = place >> 33, np.empty(len(place), dtype=np.int32)
            for p in np.unique(part):
                if p != dealt_part:
                    number = int(np.searchsorted(parts, p))
                    rows = rows_to_shards(sizes, number, shard_sizes, seed)
                    dealt_part = p
                    dealt = np.random.default_rng([seed, number]).permutation(
                        np.repeat(np.arange(shards, dtype=np.int32), rows))
                out[part == p] = dealt[place[part == p] & (1 << 33) - 1]
            yield pd.Series(out)

    order = F.xxhash64("place", F.lit(seed))
    blocks = total // (shards * BLOCK_ROWS) + 1
    dealt = placed.select("row", "place", shard_of("place").alias("shard"), order.alias("order"),
                          F.pmod(order, F.lit(blocks)).alias("block"))
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    firsts = dealt.groupBy("shard", "block").count().select(
        "shard", "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    within = Window.partitionBy("shard", "block").orderBy("order", "place")
    kept = [F.col("row")[c].alias(c) for c in docs.columns if c.lower() not in ("shard", "slot")]
    return dealt.join(firsts, ["shard", "block"]).select(
        *kept, "shard", (F.col("first") + F.row_number().over(within) - 1).alias("slot"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 40 shards of equal row counts, with each text's size and checksum."""
    text = F.coalesce("text", F.lit(""))
    return shuffle_into_shards(read_table(spark, folder, "documents"), 40).select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
