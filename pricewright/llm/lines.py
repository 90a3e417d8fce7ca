"""Drop lines that many documents repeat, keeping each in one document.

Distinct line hashes are dealt into shards.  Each shard gets a minimal perfect
hash (levels of collision-free bits, Limasset et al. 2017), which numbers its
hashes without storing them, and arrays in that numbering: a fingerprint, the
number of documents, and the document that keeps the line.  The hashes of the
documents' lines then stream past their shard's arrays; line texts are never
joined or shuffled.  A shard is served in several slices, so that a line that
stands in a third of all documents is looked up by several tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.llm.shared import read_table, stored, unused_name

#: What is stripped from both ends of a line before lines are compared.
BLANKS = " \t\n\x0b\f\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Distinct lines per shard, and tasks that share the lookups of one shard.
SHARD_LINES = 1 << 18
SLICES = 8


@dataclass
class LineIndex:
    """Numbers the hashes it was built from 0 .. n-1, without keeping them."""

    sizes: list[int]
    bits: bytes

    @staticmethod
    def _slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = (keys ^ np.uint64(level * 0x9E3779B97F4A7C15 & (1 << 64) - 1)) * np.uint64(0xBF58476D1CE4E5B9)
        return ((mixed ^ mixed >> np.uint64(29)) * np.uint64(0x94D049BB133111EB) >> np.uint64(32)) % np.uint64(size)

    @classmethod
    def of(cls, keys: np.ndarray) -> LineIndex:
        """Build from distinct 64-bit hashes."""
        sizes, levels = [], []
        while len(keys):
            size = 2 * len(keys) + 7
            slots = cls._slots(keys, len(sizes), size)
            alone = np.bincount(slots.astype(np.int64), minlength=size) == 1
            sizes.append(size)
            levels.append(alone)
            keys = keys[~alone[slots]]
        return cls(sizes, np.packbits(np.concatenate(levels)).tobytes() if levels else b"")

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """The number of each hash, or -1 where no level has a place for it."""
        bits = np.unpackbits(np.frombuffer(self.bits, np.uint8), count=sum(self.sizes)).view(bool)
        number = np.cumsum(bits, dtype=np.int64) - 1
        out, open_, start = np.full(len(keys), -1), np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes):
            at = self._slots(keys[open_], level, size).astype(np.int64) + start
            found = bits[at]
            out[open_[found]] = number[at[found]]
            open_, start = open_[~found], start + size
        return out


def line_key(line: Column) -> Column:
    """A line as it is compared: stripped, with A-Z lower-cased."""
    return F.translate(F.btrim(line, F.lit(BLANKS)), UPPER, UPPER.lower())


def line_hashes(docs: DataFrame, min_chars: int) -> DataFrame:
    """``(doc_id, hash)`` of the different long lines in each document."""
    def compute(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from xxhash import xxh64_intdigest

        for batch in batches:
            found = [{xxh64_intdigest(key.encode().lower(), 42) for line in text.split("\n")
                      if len(line) >= min_chars and len(key := line.strip(BLANKS)) >= min_chars}
                     for text in batch["text"]]
            yield pd.DataFrame({
                "doc_id": np.repeat(batch["doc_id"].to_numpy(), [len(f) for f in found]),
                "hash": np.array([h for f in found for h in f], dtype=np.uint64).view(np.int64)})

    return (docs.where("doc_id is not null and text is not null")
            .select(F.col("doc_id").cast("long"), "text").mapInPandas(compute, "doc_id long, hash long"))


def build_shard(rows: pd.DataFrame, min_docs: int) -> pd.DataFrame:
    """The arrays of one shard from its hashes, document counts and keepers."""
    keys = rows["hash"].to_numpy().view(np.uint64)
    index = LineIndex.of(keys)
    order = np.argsort(index.numbers(keys))
    counts = np.minimum(rows["n"].to_numpy(), 65535).astype(np.uint16)[order]
    return pd.DataFrame({
        "shard": rows["shard"].iloc[:1], "sizes": [index.sizes], "bits": [index.bits],
        "prints": [(keys[order] & np.uint64(255)).astype(np.uint8).tobytes()],
        "counts": [counts.tobytes()],
        "keepers": [rows["keeper"].to_numpy()[order][counts >= min_docs].tobytes()]})


ARRAYS = "sizes array<long>, bits binary, prints binary, counts binary, keepers binary"


def repeated_lines(hashes: DataFrame, min_docs: int) -> DataFrame:
    """``(doc_id, hash)`` of the lines that documents have to drop."""
    lines = stored(hashes.groupBy("hash").agg(F.count("*").alias("n"), F.max("doc_id").alias("keeper")),
                   "distinct-lines")
    shards = lines.count() // SHARD_LINES + 1
    shard = F.pmod("hash", F.lit(shards)).cast("int").alias("shard")
    arrays = stored(lines.select("*", shard).groupBy("shard").applyInPandas(
        lambda rows: build_shard(rows, min_docs), f"shard int, {ARRAYS}"), "line-arrays")

    def probe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current = None
        for batch in batches:
            # A shard's arrays come before its lookups.
            heads = np.flatnonzero(batch["bits"].notna())
            for begin, end in zip([0, *heads], [*heads, len(batch)]):
                rows = batch.iloc[begin:end]
                if not len(rows):
                    continue
                if rows["bits"].iloc[0] is not None:
                    head, rows = rows.iloc[0], rows.iloc[1:]
                    counts = np.frombuffer(head["counts"], np.uint16)
                    frequent = counts >= min_docs
                    current = (LineIndex(list(map(int, head["sizes"])), head["bits"]),
                               np.frombuffer(head["prints"], np.uint8), frequent,
                               np.cumsum(frequent) - 1, np.frombuffer(head["keepers"], np.int64))
                index, prints, frequent, place, keepers = current
                keys = rows["hash"].to_numpy(dtype=np.int64).view(np.uint64)
                ids = rows["doc_id"].to_numpy(dtype=np.int64)
                number = index.numbers(keys)
                known = (number >= 0) & (prints[number] == (keys & np.uint64(255)))
                hit = np.flatnonzero(known & frequent[number])
                hit = hit[keepers[place[number[hit]]] != ids[hit]]
                yield pd.DataFrame({"doc_id": ids[hit], "hash": keys[hit].view(np.int64)})

    none = [F.lit(None).cast(c.split()[1]).alias(c.split()[0]) for c in ARRAYS.split(", ")]
    lookups = hashes.select(shard, F.pmod(F.hash("doc_id"), F.lit(SLICES)).alias("slice"),
                            F.lit(1).alias("turn"), "doc_id", "hash", *none)
    served = arrays.select("shard", F.explode(F.sequence(F.lit(0), F.lit(SLICES - 1))).alias("slice"),
                           F.lit(0).alias("turn"), F.lit(0).cast("long").alias("doc_id"),
                           F.lit(0).cast("long").alias("hash"), *[c.split()[0] for c in ARRAYS.split(", ")])
    return (served.unionByName(lookups).repartition("shard", "slice")
            .sortWithinPartitions("shard", "slice", "turn")
            .mapInPandas(probe, "doc_id long, hash long"))


def drop_repeated_lines(docs: DataFrame, min_docs: int = 5, min_chars: int = 40) -> DataFrame:
    """Documents without the lines that at least ``min_docs`` documents hold.

    Lines are parted by line feeds and compared without white space at their
    ends and with A-Z lower-cased.  A line of fewer than ``min_chars``
    characters always stays; a repeated one stays only in the document with the
    largest ``doc_id``.  Returns all columns of ``docs`` with ``text`` reduced,
    and ``n_lines`` (before dropping) and ``n_dropped``, which replace columns
    of those names.  A null or empty text is one empty line and stays as it
    is; rows that share a ``doc_id`` are one document in counting and all keep
    its lines; rows without ``doc_id`` are not counted and lose nothing.
    """
    hashes = stored(line_hashes(docs, min_chars).distinct(), "line-hashes")
    drops = repeated_lines(hashes, min_docs).groupBy(F.col("doc_id").alias("dropping_id")).agg(
        F.collect_list("hash").alias("dropped_hashes"))
    joined = docs.join(drops, docs["doc_id"] == drops["dropping_id"], "left")
    text, gone = docs["text"], drops["dropped_hashes"]
    lines = F.split(text, "\n")
    kept = F.filter(lines, lambda line: (F.char_length(F.btrim(line, F.lit(BLANKS))) < min_chars)
                    | ~F.array_contains(gone, F.xxhash64(line_key(line))))
    left = F.when(gone.isNotNull(), kept)
    n_lines = F.coalesce(F.char_length(text) - F.char_length(F.replace(text, F.lit("\n"), F.lit(""))),
                         F.lit(0)) + 1
    others = [docs[c] for c in docs.columns if c not in ("text", "n_lines", "n_dropped")]
    left_lines = unused_name(docs, "left_lines")
    reduced = joined.select(*others, text.alias("text"), n_lines.cast("long").alias("n_lines"), left.alias(left_lines))
    return reduced.select(
        *[F.when(F.col(left_lines).isNull(), F.col("text")).otherwise(F.array_join(left_lines, "\n")).alias("text")
          if c == "text" else reduced[c] for c in docs.columns if c not in ("n_lines", "n_dropped")],
        "n_lines",
        F.when(F.col(left_lines).isNull(), 0).otherwise(F.col("n_lines") - F.size(left_lines)).cast("long").alias("n_dropped"))


def line_dedup_report(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated lines dropped from all documents, with a digest of what stays."""
    return drop_repeated_lines(read_table(spark, folder, "documents")).select(
        "doc_id", "n_lines", "n_dropped",
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
