"""Pack tokenised documents into fixed-length training sequences.

Every document is cut into pieces of the sequence length and a shorter last
piece.  Only a histogram of piece lengths is packed: lengths are placed from
the longest to the shortest, each into the emptiest packing pattern that has
room (shortest-pack-first, Krell et al. 2021), and patterns carry counts, so
the work depends on the sequence length and not on the corpus.  Each piece then
finds its place by its rank among the pieces of its length.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricewright.llm.shared import read_table, stored
from pricewright.llm.tokens import worker_encoder

PIECE = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
         "part int, turn long")


def pack_histogram(counts: dict[int, int], room: int) -> list[tuple[int, list[int]]]:
    """Packing patterns for ``{length: pieces}``, as ``(times used, lengths)``.

    The number of patterns is at most twice the number of different lengths,
    because every step uses up either a length or an open pattern.
    """
    by_space: dict[int, list[tuple[int, list[int]]]] = {}
    done = []
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            space = max(by_space, default=0)
            if space < length:
                # Nothing has room: open as many sequences as hold these pieces.
                fits = room // length
                whole, rest = divmod(left, fits)
                for times, n in ((whole, fits), (1, rest)):
                    if times and n:
                        by_space.setdefault(room - n * length, []).append((times, [length] * n))
                break
            times, lengths = by_space[space].pop()
            if not by_space[space]:
                del by_space[space]
            used = min(times, left)
            if times > used:
                by_space.setdefault(space, []).append((times - used, lengths))
            by_space.setdefault(space - length, []).append((used, [*lengths, length]))
            left -= used
    done += [pattern for patterns in by_space.values() for pattern in patterns]
    return done


def places(patterns: list[tuple[int, list[int]]]) -> dict[int, tuple[np.ndarray, ...]]:
    """Where the pieces of each length go, by their rank.

    For each length: the rank after the last piece of every run of places, the
    run's first sequence, and the offset inside the sequence.
    """
    runs: dict[int, list[tuple[int, int, int]]] = {}
    sequence = 0
    for times, lengths in patterns:
        offset = 0
        for length in lengths:
            runs.setdefault(length, []).append((times, sequence, offset))
            offset += length
        sequence += times
    out = {}
    for length, rows in runs.items():
        times, first, offset = np.array(rows, dtype=np.int64).T
        out[length] = (np.cumsum(times), first - (np.cumsum(times) - times), offset)
    return out


def cut_documents(docs: DataFrame, tokenizer_file: str, end_id: int, room: int) -> DataFrame:
    """Pieces of all documents: where they start, their length and checksum.

    ``part`` and ``turn`` number the pieces of each length inside the task
    that cut them.
    """
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = worker_encoder(tokenizer_file, spaced=False)
        part, seen = TaskContext.get().partitionId(), [0] * (room + 1)
        end = np.uint32(end_id).tobytes()
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch["doc_id"], encoder.encode(batch["text"].tolist())):
                ids += end
                total = len(ids) // 4
                for start in range(0, total, room):
                    piece = ids[4 * start:4 * (start + room)]
                    length = len(piece) // 4
                    rows.append((doc_id, start, length, zlib.crc32(piece), total, part,
                                 seen[length]))
                    seen[length] += 1
            out = pd.DataFrame(rows, columns=[c.split()[0] for c in PIECE.split(", ")])
            yield out.astype({"doc_id": "Int64"})

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInPandas(cut, PIECE)


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int = 1,
                   room: int = 2048) -> DataFrame:
    """Give every piece of every document its place in a training sequence.

    Takes ``doc_id`` and ``text``; other columns are ignored.  Returns
    ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset``, one
    row per piece.  A null or empty text is a document of the end mark alone,
    a long text is cut into as many pieces as it needs, repeated rows are packed once
    per row, and an empty table gives no rows.
    """
    pieces = stored(cut_documents(docs, tokenizer_file, end_id, room), "pieces")
    counts = stored(pieces.groupBy("length", "part").agg(F.count("*").alias("n")), "lengths")
    # At most one row per length up to the sequence length.
    histogram = {r[0]: r[1] for r in counts.groupBy("length").agg(F.sum("n")).collect()}
    runs = places(pack_histogram(histogram, room))

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(
        Window.unboundedPreceding, -1)
    ranked = pieces.join(
        counts.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")),
        ["length", "part"])

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rank = (batch.pop("before") + batch.pop("turn")).to_numpy()
            sequence, offset = np.empty_like(rank), np.empty_like(rank)
            for length, rows in batch.groupby("length").indices.items():
                ends, base, at = runs[length]
                run = np.searchsorted(ends, rank[rows], side="right")
                sequence[rows], offset[rows] = base[run] + rank[rows], at[run]
            yield batch.assign(sequence_id=sequence, offset=offset)

    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
    return ranked.select(*columns, "before", "turn").mapInPandas(
        place, ", ".join(f"{c} long" for c in [*columns, "sequence_id", "offset"]))


def packed_documents(spark: SparkSession, folder: str,
                     tokenizer_folder: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, one row per piece."""
    return pack_documents(read_table(spark, folder, "documents"), os.path.join(
        tokenizer_folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
