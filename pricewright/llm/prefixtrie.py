"""Count what conversations share at their beginning, in a trie of their turns.

Every turn gets an identifier made from all turns up to it, so equal beginnings
have equal identifiers and a conversation is a path of them.  Different paths are
sorted and cut into shards.  A shard writes its part of the trie as balanced
parentheses; the matching parenthesis delimits a node's subtree, counting "()"
pairs in between gives its leaves, and differences of cumulative arrays give its
conversations and savings.  Only nodes on a shard's first and last path, its
spine, can go on in other shards; these are merged at the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright.llm.shared import stored

#: Bytes of a turn's identifier.
ID = 16
#: Turns of different conversations in a shard, about.
SHARD_TURNS = 1 << 18
#: Conversation numbers that are joined to one text before texts are put together.
IDS_TOGETHER = 1 << 14

NODE = ("node binary, parent binary, depth long, chars long, spine boolean, conv_id long, parent_conv_id long, "
        "n_convs long, n_children long, n_leaves long, saved_tokens long")


class Parentheses:
    """Balanced parentheses with the lowest excess of blocks, blocks of blocks and so on.

    The excess at a place is the number of open parentheses after it.  It moves
    by one, so the first place that is as low as wanted has exactly that excess,
    and the minima alone tell whether a block holds one.
    """

    FAN = 16

    def __init__(self, is_open: np.ndarray):
        self.lows = [np.cumsum(np.where(is_open, 1, -1), dtype=np.int32)]
        while len(self.lows[-1]) > 1:
            low = self.lows[-1]
            self.lows[-1] = low = np.pad(low, (0, -len(low) % self.FAN), constant_values=np.iinfo(np.int32).max)
            self.lows.append(low.reshape(-1, self.FAN).min(axis=1))

    def find_close(self, opens: np.ndarray) -> np.ndarray:
        """Where the parentheses opened at ``opens`` are closed."""
        closes, left, place = np.full(len(opens), -1), np.arange(len(opens)), opens
        wanted = self.lows[0][opens] - 1
        fan = np.arange(self.FAN)
        for level, low in enumerate(self.lows[:-1]):
            # Look behind the place in its own block; where nothing is low enough, behind the block.
            near = place[:, None] // self.FAN * self.FAN + fan
            fits = (near > place[:, None]) & (low[near] <= wanted[left][:, None])
            hit = fits.any(axis=1)
            found, goal = near[hit, fits[hit].argmax(axis=1)], wanted[left[hit]]
            for below in reversed(self.lows[:level]):
                near = found[:, None] * self.FAN + fan
                found = near[np.arange(len(near)), (below[near] <= goal[:, None]).argmax(axis=1)]
            closes[left[hit]] = found
            left, place = left[~hit], place[~hit] // self.FAN
        return closes


def conversation_paths(turns: DataFrame, members: DataFrame) -> DataFrame:
    """``conv_id, path, chars``: each conversation's turn identifiers and text lengths, as packed bytes."""
    def texts(name: str) -> Column:
        return F.coalesce(name, F.lit(""))

    content = F.unhex(F.md5(F.concat(F.char_length(texts("role")), F.lit(" "), texts("role"), texts("text"))))
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn", content.alias("content"),
        F.char_length(texts("text")).cast("long").alias("chars"))
    heads = members.where("conv_id is not null").select(F.col("conv_id").cast("long")).distinct().select(
        "conv_id", F.lit(None).cast(turns.schema["turn"].dataType).alias("turn"),
        F.lit(None).cast("binary").alias("content"), F.lit(0).cast("long").alias("chars"))

    def chain(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, path, chars = None, [], []

        def finished() -> tuple:
            return current, b"".join(path), np.array(chars, dtype="<i8").tobytes()

        for batch in batches:
            out = []
            for conv, content, length in zip(batch["conv_id"].tolist(), batch["content"], batch["chars"].tolist()):
                if conv != current:
                    if current is not None:
                        out.append(finished())
                    current, path, chars = conv, [], []
                if content is not None:
                    before = path[-1] if path else b""
                    path.append(hashlib.blake2b(before + bytes(content), digest_size=ID).digest())
                    chars.append(length)
            yield pd.DataFrame(out, columns=["conv_id", "path", "chars"])
        if current is not None:
            yield pd.DataFrame([finished()], columns=["conv_id", "path", "chars"])

    return (rows.unionByName(heads).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "content")
            .mapInPandas(chain, "conv_id long, path binary, chars binary"))


def encode_shard(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The trie nodes of one shard, whose different paths arrive in order."""
    nodes, parents, chars, ends, lowest, depths, symbols = [b""], [-1], [0], [0], [None], [0], [True]
    open_nodes, first_spine, last = [0], None, b""
    for batch in batches:
        for path, sizes, n, conv in zip(batch["path"], batch["chars"], batch["n"].tolist(), batch["conv_id"].tolist()):
            path, sizes = bytes(path), np.frombuffer(sizes, "<i8")
            same = 0
            while same < min(len(path), len(last)) and path[same:same + ID] == last[same:same + ID]:
                same += ID
            same //= ID
            symbols += [False] * (len(open_nodes) - 1 - same)
            del open_nodes[same + 1:]
            for depth in range(same, len(path) // ID):
                nodes.append(path[depth * ID:depth * ID + ID])
                parents.append(open_nodes[-1])
                chars.append(int(sizes[depth]))
                ends.append(0)
                lowest.append(None)
                depths.append(depth + 1)
                symbols.append(True)
                open_nodes.append(len(nodes) - 1)
            ends[open_nodes[-1]], lowest[open_nodes[-1]], last = n, conv, path
            first_spine = first_spine or list(open_nodes)
    if first_spine is None:
        return
    symbols += [False] * len(open_nodes)
    is_open, parent, depth = np.array(symbols), np.array(parents), np.array(depths)
    spine = np.zeros(len(nodes), dtype=bool)
    spine[first_spine + open_nodes] = True

    opens = np.flatnonzero(is_open)
    closes = Parentheses(is_open).find_close(opens)
    # Nodes are numbered as they open, so a subtree is a range of numbers.
    begin, end = np.arange(len(nodes)), np.cumsum(is_open)[closes]

    def within(values: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(values)])
        return total[end] - total[begin]

    n_convs = within(np.array(ends))
    leaf = is_open[opens] & ~is_open[opens + 1]
    saved = np.where(spine, 0, (n_convs - 1) * np.array(chars))
    low = np.array([np.iinfo(np.int64).max if c is None else c for c in lowest])
    by_depth = np.argsort(-depth, kind="stable")
    for level in np.split(by_depth, np.flatnonzero(np.diff(depth[by_depth])) + 1)[:-1]:
        np.minimum.at(low, parent[level], low[level])
    yield pd.DataFrame({
        "node": nodes, "parent": [None if p < 0 else nodes[p] for p in parents], "depth": depth, "chars": chars,
        "spine": spine, "conv_id": low,
        # What lies on the spine is known in full only when the spines are merged.
        "parent_conv_id": pd.Series(low[parent], dtype="Int64").mask(spine[parent]), "n_convs": n_convs,
        "n_children": np.bincount(parent[~spine], minlength=len(nodes)),
        "n_leaves": within(leaf & ~spine), "saved_tokens": within(saved)})


def merge_spines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row for each node that lies on the spine of a shard."""
    batches = [batch for batch in batches if len(batch)]
    if not batches:
        return
    rows = pd.concat(batches, ignore_index=True)
    rows["node"], rows["parent"] = rows["node"].map(bytes), rows["parent"].map(lambda p: None if p is None else bytes(p))
    merged = rows.groupby("node", sort=False).agg(
        parent=("parent", "first"), depth=("depth", "first"), chars=("chars", "first"), spine=("spine", "first"),
        conv_id=("conv_id", "min"), n_convs=("n_convs", "sum"), n_children=("n_children", "sum"),
        n_leaves=("n_leaves", "sum"), saved_tokens=("saved_tokens", "sum")).reset_index().sort_values("depth")
    place = {node: i for i, node in enumerate(merged["node"])}
    parent = np.array([place.get(p, -1) for p in merged["parent"]])
    n_children = merged["n_children"].to_numpy() + np.bincount(parent[1:], minlength=len(parent))
    # What the spine nodes of a subtree add, summed from the deepest nodes up.
    leaves = (n_children == 0).astype(np.int64)
    saved = (merged["n_convs"].to_numpy() - 1) * merged["chars"].to_numpy()
    for i in range(len(parent) - 1, 0, -1):
        leaves[parent[i]] += leaves[i]
        saved[parent[i]] += saved[i]
    yield merged.assign(
        n_children=n_children, n_leaves=merged["n_leaves"] + leaves, saved_tokens=merged["saved_tokens"] + saved,
        parent_conv_id=merged["conv_id"].iloc[parent].astype("Int64").where(parent >= 0).to_numpy())


def ends_digests(paths: DataFrame) -> DataFrame:
    """``node, ends_sha256``: a digest of the conversations that end at each node, in numerical order.

    SHA-256 reads its input from front to back.  Numbers are therefore put
    together to long texts first, wherever they lie, and the one task that ends
    up with a node only hashes these texts one after another.
    """
    def together(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            node = batch["node"].map(bytes)
            run = (node != node.shift()).cumsum() * (len(batch) // IDS_TOGETHER + 1) + np.arange(len(batch)) // IDS_TOGETHER
            ids = batch["conv_id"]
            yield pd.DataFrame({
                "node": node.groupby(run).first(), "first": ids.groupby(run).first(),
                "ids": ids.astype(str).groupby(run).agg(",".join)})

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state = None, None
        for batch in batches:
            out = []
            for node, ids in zip(batch["node"].map(bytes), batch["ids"]):
                if node == current:
                    state.update(b",")
                else:
                    if state:
                        out.append((current, state.hexdigest()))
                    current, state = node, hashlib.sha256()
                state.update(ids.encode())
            yield pd.DataFrame(out, columns=["node", "ends_sha256"])
        if state:
            yield pd.DataFrame([(current, state.hexdigest())], columns=["node", "ends_sha256"])

    return (paths.select(F.substring("path", -ID, ID).alias("node"), "conv_id")
            .repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id")
            .mapInPandas(together, "node binary, first long, ids string")
            .repartition("node").sortWithinPartitions("node", "first")
            .mapInPandas(digest, "node binary, ends_sha256 string"))


def prefix_trie(turns: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """One row for each different beginning of conversations, from the empty one on.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored.  ``members`` may name conversations in ``conv_id`` that have no
    turns.  Turns are ordered by ``turn``, null first, and those with the same
    ``turn`` by their content; a null role or text counts as empty.  Rows without
    ``conv_id`` belong to no conversation and are left out.  No conversations
    give no rows.

    A node is the first ``depth`` turns of the ``n_convs`` conversations that
    begin with them, and ``conv_id`` is the smallest of these; ``parent_conv_id``
    is that of the node one turn shorter.  ``n_children`` counts the nodes one
    turn longer and ``n_leaves`` those in its subtree that no conversation
    continues.  ``saved_tokens`` is what storing each turn of the subtree once
    saves, in characters.  ``ends_sha256`` is the digest of the conversations
    that end there, comma-joined in order.

    A conversation's turn identifiers, 24 bytes a turn, are held in memory
    together; its texts are not.
    """
    paths = stored(conversation_paths(turns, turns if members is None else members), "paths")
    total = paths.agg(F.sum(F.octet_length("path"))).first()[0] or 0
    different = paths.groupBy("path", "chars").agg(F.count("*").alias("n"), F.min("conv_id").alias("conv_id"))
    nodes = stored(different.repartitionByRange(total // (ID * SHARD_TURNS) + 1, "path").sortWithinPartitions("path")
                   .mapInPandas(encode_shard, NODE), "trie-shards")
    # Of some 100,000 nodes in a shard, its spine holds two paths; all spines fit one task.
    spines = stored(nodes.where("spine").repartition(1).mapInPandas(merge_spines, NODE), "trie-spines")
    above = spines.select(F.col("node").alias("parent"), F.col("conv_id").alias("spine_conv_id"))
    inner = nodes.where("not spine").join(above, "parent", "left").withColumn(
        "parent_conv_id", F.coalesce("parent_conv_id", "spine_conv_id")).drop("spine_conv_id")
    return inner.unionByName(spines).join(ends_digests(paths), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
