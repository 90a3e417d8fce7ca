"""The trie of conversation openings against a dictionary of all openings, on made-up turns."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from pricewright.llm import prefixtrie


def counted_directly(convs):
    members, ends, below = defaultdict(list), defaultdict(list), defaultdict(list)
    for conv, turns in convs.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
        ends[tuple(turns)].append(conv)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        if node:
            below[node[:-1]].append(node)
        leaves[node] = sum(leaves[b] for b in below[node]) or 1
        saved[node] = sum(saved[b] for b in below[node]) + (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
    return sorted((min(convs_), len(node), min(members[node[:-1]]) if node else -1, len(convs_), len(below[node]),
                   leaves[node], saved[node], hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest())
                  for node, convs_ in members.items())


def found(turns, members=None):
    return sorted((r[0], r[1], -1 if r[2] is None else r[2], *r[3:]) for r in prefixtrie.prefix_trie(turns, members).collect())


@pytest.mark.parametrize("shard_turns", [1 << 18, 40, 3])
def test_trie_equals_direct_counts(spark, monkeypatch, shard_turns):
    monkeypatch.setattr(prefixtrie, "SHARD_TURNS", shard_turns)
    monkeypatch.setattr(prefixtrie, "IDS_TOGETHER", 4)
    rnd = random.Random(2)
    convs = {n: [(rnd.choice(["user", "assistant", None]), rnd.choice(["hi", "", None, "漢字 yes"]))
                 for _ in range(rnd.randint(1, 5))] for n in range(0, 900, 3)}
    convs.update({1000 + n: [("user", "copied"), ("assistant", "answer")] for n in range(100)})
    convs[7] = [("user", "long")] * 300
    rows = [(conv, None if i == 0 else i, role, text, "x") for conv, turns in convs.items()
            for i, (role, text) in enumerate(turns)]
    rows.append((None, 1, "user", "belongs nowhere", "x"))
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, node string").repartition(5)
    convs = {conv: [(role or "", text or "") for role, text in turns_] for conv, turns_ in convs.items()}
    convs[2000] = []
    members = spark.createDataFrame([(conv,) for conv in convs] * 2, "conv_id long")
    assert found(turns, members) == counted_directly(convs)


def test_only_empty_or_no_conversations(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert found(none) == []
    assert found(none, spark.range(4, 6).withColumnRenamed("id", "conv_id")) == counted_directly({4: [], 5: []})


def test_matching_parentheses():
    rnd = np.random.default_rng(4)
    for size in (1, 2, 9, 400, 5000):
        symbols, depth, opened = [], 0, 0
        while opened < size or depth:
            up = opened < size and (depth == 0 or rnd.random() < 0.55)
            symbols.append(up)
            opened, depth = opened + up, depth + (1 if up else -1)
        stack, closes = [], {}
        for i, up in enumerate(symbols):
            if up:
                stack.append(i)
            else:
                closes[stack.pop()] = i
        opens = np.flatnonzero(symbols)
        assert prefixtrie.Parentheses(np.array(symbols)).find_close(opens).tolist() == [closes[o] for o in opens]
