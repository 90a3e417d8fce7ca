"""Near-duplicate documents by SimHash fingerprints of word shingles.

Fingerprints are compared as eight bytes, each at its position.  Fingerprints
at ``MAX_BITS`` or fewer differing bits share at least five of these positional
bytes, so an inverted index over positional bytes finds every linked pair, and
counting a pair's shared bytes sorts out most others before their bits are
compared.  Single bytes would make posting lists that grow with the square of
the corpus; the index therefore joins them four at a time (``KEYS``), which
still misses no pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricewright.llm.shared import connected_components, read_table, stored, unused_name

#: Fingerprints with at most this many differing bits are linked.
MAX_BITS = 3
#: Positional bytes that linked fingerprints share at least.
MIN_SHARED = 8 - MAX_BITS
#: The 14 sets of four byte positions whose numbers cancel under XOR.  Any three
#: positions lie together in one of them, and the other four positions form one
#: as well, so wherever three bits differ, some set is left untouched.
KEYS = [k for k in combinations(range(8), 4) if k[0] ^ k[1] ^ k[2] ^ k[3] == 0]
#: Fingerprints compared at once; longer posting lists are compared block by block.
BLOCK = 2048


def fingerprint(text: str, shingle: int = 3) -> int:
    """SimHash of the text's word shingles, as a signed 64-bit number.

    A-Z is lower-cased and words are parted by ASCII white space.  A text with
    fewer words than a shingle is one shingle; one without words gets 0.
    """
    from xxhash import xxh64_intdigest

    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    size = min(shingle, len(words))
    starts = [0, *(ends[:len(words) - size] + 1).tolist()]
    hashes = np.array([xxh64_intdigest(line[a:b], 42)
                       for a, b in zip(starts, ends[size - 1:].tolist())], dtype="<u8")
    total = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), 8192):
        bits = np.unpackbits(hashes[i:i + 8192].view(np.uint8).reshape(-1, 8), axis=1,
                             bitorder="little")
        total += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * total > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id, fp`` of every row; a null text has no words."""
    def compute(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"],
                                "fp": [fingerprint(t, shingle) for t in batch["text"]]})

    return docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")
                       ).mapInPandas(compute, "doc_id long, fp long")


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace links by one link from each node to the smallest of its component."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[:len(a)], ends[len(a):]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if (new == root).all():
            break
        root = new
    linked = root != np.arange(len(nodes))
    return nodes[linked], nodes[root[linked]]


def links_in_lists(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Verified links inside posting lists that arrive one after another.

    Rows hold ``list`` (sorted), ``fp`` and ``node``.  Each row is compared with
    those a fixed distance behind it in the same list, for growing distances.
    """
    def linked(rows: pd.DataFrame) -> pd.DataFrame:
        lists, node = rows["list"].to_numpy(), rows["node"].to_numpy()
        fp = rows["fp"].to_numpy().view(np.uint64)
        found_a, found_b, pending = [], [], 0
        near = np.arange(len(lists))
        step = 0
        while len(near):
            step += 1
            near = near[near + step < len(lists)]
            near = near[lists[near] == lists[near + step]]
            differ = fp[near] ^ fp[near + step]
            shared = (differ.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
            hit = near[shared >= MIN_SHARED]
            hit = hit[np.bitwise_count(fp[hit] ^ fp[hit + step]) <= MAX_BITS]
            if len(hit):
                found_a.append(node[hit])
                found_b.append(node[hit + step])
                pending += len(hit)
            if pending > 1_000_000:
                a, b = forest(np.concatenate(found_a), np.concatenate(found_b))
                found_a, found_b, pending = [a], [b], 0
        if not found_a:
            return pd.DataFrame({"a": [], "b": []}, dtype="int64")
        a, b = forest(np.concatenate(found_a), np.concatenate(found_b))
        return pd.DataFrame({"a": a, "b": b})

    kept = None
    for batch in batches:
        rows = batch if kept is None else pd.concat([kept, batch], ignore_index=True)
        last = (rows["list"] != rows["list"].iloc[-1]).sum() if len(rows) else 0
        kept = rows.iloc[last:]
        if last:
            yield linked(rows.iloc[:last])
    if kept is not None and len(kept):
        yield linked(kept)


def near_links(distinct: DataFrame) -> DataFrame:
    """Links between different fingerprints, thinned to a forest per list block.

    ``distinct`` has one row ``fp, node`` per fingerprint.  A posting list
    longer than ``BLOCK`` is compared block against block, each pair of blocks
    in a group of its own, so no task has to hold a long list.
    """
    byte = [F.shiftrightunsigned("fp", 8 * i).bitwiseAND(255) for i in range(8)]
    keys = [sum((byte[p] * (1 << 8 * i) for i, p in enumerate(k)), F.lit(n << 32))
            for n, k in enumerate(KEYS)]
    postings = distinct.select("fp", "node", F.explode(F.array(*keys)).alias("key"))
    by_key = Window.partitionBy("key")
    blocked = (postings
               .withColumn("block", F.floor((F.row_number().over(by_key.orderBy("fp")) - 1) / BLOCK))
               .withColumn("size", F.count("*").over(by_key)).where("size > 1"))
    others = F.sequence(F.lit(0), F.floor((F.col("size") - 1) / BLOCK))
    grouped = blocked.select("fp", "node", "key", "block", F.explode(others).alias("other")).select(
        "fp", "node", F.xxhash64("key", F.least("block", "other"),
                                 F.greatest("block", "other")).alias("list"))
    return (grouped.repartition("list").sortWithinPartitions("list")
            .mapInPandas(links_in_lists, "a long, b long"))


def near_duplicates(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """The group of near-duplicates that each document belongs to.

    Takes ``doc_id`` and ``text``; other columns are ignored.  Returns per row
    ``doc_id``, ``fingerprint`` as 16 hexadecimal digits, and ``component_id``,
    the smallest ``doc_id`` that links of at most three differing bits reach.
    Null and empty texts share the fingerprint zero and are linked like any
    other; repeated rows are returned as often as they occur; a row without
    ``doc_id`` is returned with its group but cannot name it, and a group
    without any ``doc_id`` has a null ``component_id``.
    """
    prints = stored(fingerprints(docs, shingle), "fingerprints")
    distinct = stored(prints.groupBy("fp").agg(F.min("doc_id").alias("first")), "distinct")
    # Fingerprints are linked, whether or not their documents have an id.
    groups = connected_components(near_links(distinct.select("fp", F.col("fp").alias("node"))))
    grouped = distinct.join(groups.withColumnRenamed("node", "fp"), "fp", "left").select(
        "fp", "first", F.coalesce("component", "fp").alias("component"))
    names = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    named = grouped.join(names, "component").select("fp", "component_id")
    return prints.join(named, "fp", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups over all documents, by three-word shingles."""
    return near_duplicates(read_table(spark, folder, "documents"))


def keep_one_per_group(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: each group keeps its smallest ``doc_id``.

    Only the identifiers to drop are joined with the texts.  They are written out
    first, so that Spark knows their size and can leave the texts in place where
    they are few.  Of rows that agree in ``doc_id`` and ``text`` one stays; rows
    without ``doc_id`` cannot be told apart and all stay.
    """
    known_id = unused_name(docs, "known_id")
    ids = stored(near_duplicates(docs, shingle).where("doc_id is not null").groupBy(
        F.col("doc_id").alias(known_id)).agg(
            F.max(F.col("component_id") == F.col("doc_id")).alias("stays"), F.count("*").alias("n")), "groups")
    match = F.col("doc_id") == F.col(known_id)
    left = docs.join(stored(ids.where("not stays or n > 1").select(known_id), "left-out"), match, "left_anti")
    repeated = stored(ids.where("stays and n > 1").select(known_id), "repeated-ids")
    if repeated.isEmpty():
        return left
    return left.unionByName(docs.join(repeated, match, "left_semi").dropDuplicates(["doc_id", "text"]))
