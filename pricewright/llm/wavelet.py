"""Token ids of a corpus in compressed files that answer queries in place.

The ids of consecutive documents form a shard.  A shard is a wavelet matrix
(Claude, Navarro and Ordonez 2015): one bit-plane per bit of an id, most
significant first, where each plane lists the ids in the order left by a
stable split on the planes before it.  With running bit counts per block, a
token is read, counted or located by one rank or select step per plane.  Each
shard is one row in a compressed Parquet file of its own, so any store that Spark
writes to can hold it.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.llm.shared import read_table
from pricewright.llm.tokens import worker_encoder
from pricewright.session import scratch_path

#: Bits between two running counts of a plane.
BLOCK = 512
SHARD = ("part int, shard int, part_start long, n_tokens long, doc_ids array<long>, "
         "doc_tokens array<long>, planes array<binary>, ranks array<binary>, zeros array<long>")


@dataclass
class WaveletMatrix:
    """Ids ``0 .. 2**len(planes) - 1`` with rank and select on their bits."""

    size: int
    planes: list[bytes]
    ranks: list[bytes]
    zeros: list[int]

    @classmethod
    def of(cls, ids: np.ndarray, bits: int) -> WaveletMatrix:
        """Split ``ids`` into planes."""
        ids = ids.astype(np.uint16 if bits <= 16 else np.uint32)
        out = cls(len(ids), [], [], [])
        for shift in range(bits - 1, -1, -1):
            ones = (ids & ids.dtype.type(1 << shift)).astype(bool)
            packed = np.packbits(ones, bitorder="little")
            starts = np.arange(0, len(packed), BLOCK // 8)
            inside = (np.add.reduceat(np.bitwise_count(packed), starts, dtype=np.uint32)
                      if len(packed) else np.zeros(0, np.uint32))
            ids = np.concatenate([np.compress(~ones, ids), np.compress(ones, ids)])
            out.planes.append(packed.tobytes())
            out.ranks.append((np.cumsum(inside, dtype=np.uint32) - inside).tobytes())
            out.zeros.append(len(ids) - int(inside.sum()))
        return out

    def ones_before(self, plane: int, at: int) -> int:
        """Rank: how many of a plane's first ``at`` bits are set."""
        if not at:
            return 0
        block = (at - 1) // BLOCK
        count = int(np.frombuffer(self.ranks[plane], np.uint32)[block])
        bits = int.from_bytes(self.planes[plane][block * BLOCK // 8:(at + 7) // 8], "little")
        return count + (bits & ((1 << (at - block * BLOCK)) - 1)).bit_count()

    def locate(self, plane: int, bit: int, nth: int) -> int:
        """Select: where a plane's ``nth`` (from 0) bit of this value stands."""
        low, high = 0, self.size
        while high - low > 1:
            mid = (low + high) // 2
            ones = self.ones_before(plane, mid)
            low, high = (mid, high) if (ones if bit else mid - ones) <= nth else (low, mid)
        return low

    def access(self, at: int) -> int:
        """The id at a position."""
        value = 0
        for plane, zeros in enumerate(self.zeros):
            ones = self.ones_before(plane, at)
            bit = self.ones_before(plane, at + 1) - ones
            value, at = 2 * value + bit, zeros + ones if bit else at - ones
        return value

    def _range(self, value: int, begin: int, end: int) -> tuple[int, int]:
        for plane, zeros in enumerate(self.zeros):
            bit = value >> (len(self.zeros) - 1 - plane) & 1
            a, b = self.ones_before(plane, begin), self.ones_before(plane, end)
            begin, end = (zeros + a, zeros + b) if bit else (begin - a, end - b)
        return begin, end

    def count(self, value: int, begin: int = 0, end: int | None = None) -> int:
        """How often an id occurs between two positions."""
        if not 0 <= value < 1 << len(self.zeros):
            return 0
        low, high = self._range(value, begin, self.size if end is None else end)
        return max(high - low, 0)

    def occurrence(self, value: int, nth: int) -> int:
        """Position of the ``nth`` (from 0) occurrence of an id, or -1."""
        if not 0 <= nth < self.count(value):
            return -1
        at = self._range(value, 0, self.size)[0] + nth
        for plane in range(len(self.zeros) - 1, -1, -1):
            bit = value >> (len(self.zeros) - 1 - plane) & 1
            at = self.locate(plane, bit, at - self.zeros[plane] if bit else at)
        return at

    def ids(self) -> np.ndarray:
        """All ids, by undoing the splits from the last plane to the first."""
        bits = len(self.zeros)
        out = np.zeros(self.size, np.uint16 if bits <= 16 else np.uint32)
        for plane in range(bits - 1, -1, -1):
            ones = np.unpackbits(np.frombuffer(self.planes[plane], np.uint8), count=self.size,
                                 bitorder="little").view(bool)
            before = np.empty_like(out)
            before[~ones] = out[:self.zeros[plane]]
            before[ones] = out[self.zeros[plane]:] | out.dtype.type(1 << (bits - 1 - plane))
            out = before
        return out


def write_token_shards(docs: DataFrame, path: str, tokenizer_file: str, end_id: int,
                       shard_tokens: int = 1 << 22) -> None:
    """Encode all documents and write them as shards in ascending ``doc_id``.

    Takes ``doc_id`` and ``text``; other columns are ignored.  A null text
    counts as empty, and every document ends in ``end_id``.  A shard closes
    with the document that fills it, so one very long document makes a long
    shard.  Rows without ``doc_id`` come first; rows that share one stay next
    to each other as documents of their own.  An empty table writes no shard.
    """
    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = worker_encoder(tokenizer_file, spaced=True)
        bits = max(encoder.tokenizer.get_vocab_size() - 1, end_id).bit_length()
        part, shard, start = TaskContext.get().partitionId(), 0, 0
        end = np.uint32(end_id).tobytes()
        doc_ids: list[int | None] = []
        pieces: list[bytes] = []
        waiting = 0

        def close() -> pd.DataFrame:
            nonlocal shard, start, waiting
            matrix = WaveletMatrix.of(np.frombuffer(b"".join(pieces), "<u4"), bits)
            row = (part, shard, start, matrix.size, list(doc_ids), [len(p) // 4 for p in pieces],
                   matrix.planes, matrix.ranks, matrix.zeros)
            shard, start, waiting = shard + 1, start + matrix.size, 0
            doc_ids.clear()
            pieces.clear()
            return pd.DataFrame([row], columns=[c.split()[0] for c in SHARD.split(", ")])

        for batch in batches:
            known = batch["doc_id"].notna()
            for doc_id, given, ids in zip(batch["doc_id"].fillna(0).astype("int64"), known,
                                          encoder.encode(batch["text"].tolist())):
                doc_ids.append(int(doc_id) if given else None)
                pieces.append(ids + end)
                waiting += len(pieces[-1]) // 4
                if waiting >= shard_tokens:
                    yield close()
        if pieces:
            yield close()

    # The second key parts the rows of an id that very many rows share.
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"),
                        F.monotonically_increasing_id().alias("row"))
    (texts.repartitionByRange("doc_id", "row").sortWithinPartitions("doc_id", "row")
     .select("doc_id", "text").mapInPandas(build, SHARD)
     .write.option("compression", "zstd").option("maxRecordsPerFile", 1).parquet(path))


def read_token_shards(spark: SparkSession, path: str) -> DataFrame:
    """Read the shards back: one row per document with its place and checksum.

    Returns ``doc_id, start, n_tokens, ids_crc32``; ``start`` counts the ids of
    all documents before.  The Spark driver sees one total per written
    partition, from which the partitions' starts follow.
    """
    shards = spark.read.schema(SHARD).parquet(path)
    totals = shards.groupBy("part").agg(F.sum("n_tokens")).orderBy("part").collect()
    starts, before = {}, 0
    for part, tokens in totals:
        starts[part], before = before, before + tokens

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                ids = WaveletMatrix(row.n_tokens, row.planes, row.ranks, list(row.zeros)).ids()
                lengths = np.asarray(row.doc_tokens, dtype=np.int64)
                ends = np.cumsum(lengths)
                yield pd.DataFrame({
                    "doc_id": pd.array([None if d is None or d != d else int(d)
                                        for d in row.doc_ids], dtype="Int64"),
                    "start": starts[row.part] + row.part_start + ends - lengths,
                    "n_tokens": lengths,
                    "ids_crc32": [zlib.crc32(ids[b - n:b].astype("<u4").tobytes())
                                  for b, n in zip(ends.tolist(), lengths.tolist())]})

    return shards.mapInPandas(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_shard_round_trip(spark: SparkSession, folder: str, tokenizer_folder: str | None = None,
                           out: str | None = None) -> DataFrame:
    """Write the ids of all documents to shards and list what the files hold."""
    path = out or scratch_path(spark, "token-shards")
    write_token_shards(read_table(spark, folder, "documents"), path, os.path.join(
        tokenizer_folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=2)
    return read_token_shards(spark, path)
