"""Model inputs, table overviews, written feature lists and the leaderboard of blends."""

import pytest
from pyspark.sql import functions as F

from pricewright.operators import profile
from pricewright.plans import blending, common


def test_overview_lists_every_column_even_of_empty_tables(spark):
    tables = {"full": spark.createDataFrame([(1, "x"), (2, None)], "a long, b string"),
              "empty": spark.createDataFrame([], "c double")}
    rows = profile.overview(spark, tables).collect()
    assert {tuple(r) for r in rows} == {("full", 1, "a", "bigint", 2, 2), ("full", 2, "b", "string", 2, 2),
                                        ("empty", 1, "c", "double", 0, 1)}


def test_leaderboard_scores_members_and_never_ranks_the_blend_below_them(spark, small_dir):
    board = {r.entry: r for r in blending.blend_leaderboard(spark, small_dir).collect()}
    ordered = sorted(board.values(), key=lambda r: (r.mae, r.entry))
    assert [r.rank for r in ordered] == list(range(1, len(board) + 1))
    members = [name for name in board if name not in ("mean", "blend", "stack")]
    assert board["blend"].mae <= min(board[m].mae for m in members) + 1e-9
    oof = common.predictions(spark, small_dir).where("split = 'oof'").groupBy("SaleID").pivot("model", members).agg(
        F.first("prediction")).join(common.predictions(spark, small_dir).groupBy("SaleID").agg(
            F.max("price").alias("price")), "SaleID").dropna().toPandas()
    for m in members:
        assert board[m].mae == pytest.approx((oof[m].clip(lower=1) - oof.price).abs().mean())
