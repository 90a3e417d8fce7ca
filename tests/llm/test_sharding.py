"""Uniform shuffles into shards, on made-up rows."""

from collections import Counter
from math import comb

import numpy as np
import pytest

from pricewright.llm import sharding


def test_hypergeometric_draws_follow_the_distribution():
    rng = np.random.default_rng(1)
    seen = Counter(sharding.hypergeometric(rng, 7, 9, 6) for _ in range(20_000))
    for k in range(7):
        assert seen[k] / 20_000 == pytest.approx(comb(7, k) * comb(9, 6 - k) / comb(16, 6), abs=0.02)
    assert sharding.hypergeometric(rng, 0, 5, 3) == 0 and sharding.hypergeometric(rng, 5, 0, 3) == 3
    many = [sharding.hypergeometric(rng, 10**10, 3 * 10**10, 2 * 10**9) for _ in range(50)]
    assert np.mean(many) == pytest.approx(5 * 10**8, rel=1e-4)


def test_partition_rows_and_shard_sizes_add_up():
    sizes, shards = np.array([5, 0, 17, 1, 30]), [11, 11, 11, 10, 10]
    matrix = np.array([sharding.rows_to_shards(sizes, part, shards, 7) for part in range(5)])
    assert matrix.sum(axis=1).tolist() == sizes.tolist() and matrix.sum(axis=0).tolist() == shards


@pytest.mark.parametrize("block_rows", [1 << 14, 10])
def test_every_row_gets_one_slot(spark, monkeypatch, block_rows):
    monkeypatch.setattr(sharding, "BLOCK_ROWS", block_rows)
    rows = [(i if i % 5 else None, "same text" if i % 3 else None, "x", i, i) for i in range(500)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string, place int, row int").repartition(7)
    out = sharding.shuffle_into_shards(docs, 9)
    assert out.columns == ["doc_id", "text", "place", "row", "shard", "slot"]
    out = out.collect()
    assert Counter((r.doc_id, r.text, r.place, r.row) for r in out) == Counter((a, b, d, e) for a, b, _, d, e in rows)
    slots = {}
    for r in out:
        slots.setdefault(r.shard, []).append(r.slot)
    assert sorted(map(len, slots.values())) == [111] * 8 + [112]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_shuffle_mixes_rows_evenly(spark):
    out = sharding.shuffle_into_shards(spark.range(20_000).repartition(4, "id"), 4, seed=5).toPandas()
    assert abs(np.corrcoef(out["id"], out["slot"])[0, 1]) < 0.03
    low = out[out["id"] < 10_000].groupby("shard").size()
    assert (abs(low - 2500) < 200).all()


def test_few_and_no_rows(spark):
    assert sorted(r.slot for r in sharding.shuffle_into_shards(spark.range(3), 40).collect()) == [0, 0, 0]
    assert sharding.shuffle_into_shards(spark.range(0), 40).collect() == []
