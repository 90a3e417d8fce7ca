"""Laws of the random splits, encoders, solvers and sketches."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricewright.operators import  profile, splits
from pricewright.plans import common, sampling


def _ids(spark, n=2000):
    return spark.range(n).withColumnRenamed("id", "SaleID").withColumn(
        "stratum", (F.col("SaleID") * 7919 % 10).cast("int"))


def test_holdout_exact_size_and_partition_free(spark):
    df = _ids(spark, 1001)
    a = splits.holdout_flag(df, "SaleID", 0.15, 42)
    b = splits.holdout_flag(df.repartition(7), "SaleID", 0.15, 42)
    va = {r.SaleID for r in a.where("is_valid").collect()}
    vb = {r.SaleID for r in b.where("is_valid").collect()}
    assert len(va) == math.ceil(0.15 * 1001) and va == vb
    other = {r.SaleID for r in splits.holdout_flag(df, "SaleID", 0.15, 7).where("is_valid").collect()}
    assert other != va


def test_sample_is_exact_and_reproducible(spark):
    df = _ids(spark, 3000)
    a = {r.SaleID for r in splits.sample_n(df, "SaleID", 500, 42).collect()}
    b = {r.SaleID for r in splits.sample_n(df.repartition(5), "SaleID", 500, 42).collect()}
    assert len(a) == 500 and a == b
    assert len(splits.sample_n(df, "SaleID", 5000, 42).collect()) == 3000


def test_folds_balanced_within_strata(spark):
    df = _ids(spark, 2003)
    folds = splits.stratified_folds(df, "SaleID", "stratum", 5, 42)
    counts = folds.groupBy("stratum", "fold").count().collect()
    by = {}
    for r in counts:
        by.setdefault(r.stratum, []).append(r["count"])
    assert all(max(v) - min(v) <= 1 and len(v) == 5 for v in by.values())
    again = splits.stratified_folds(df.repartition(3), "SaleID", "stratum", 5, 42)
    assert sorted(folds.select("SaleID", "fold").collect()) == sorted(again.select("SaleID", "fold").collect())


def test_folds_independent_of_holdout(spark):
    df = _ids(spark, 4000)
    folds = splits.stratified_folds(df, "SaleID", "stratum", 5, 42)
    both = splits.holdout_flag(folds, "SaleID", 0.15, 42)
    shares = [r[1] for r in both.groupBy("fold").agg(F.avg(F.col("is_valid").cast("double"))).collect()]
    assert max(shares) - min(shares) < 0.06


def test_approximate_quantiles_rank_error(spark, data_dir):
    df = common.train(spark, data_dir)
    prices = np.sort(np.array([r.price for r in df.select("price").collect() if r.price is not None]))
    n = len(prices)
    for r in sampling_rows(spark, data_dir):
        lo, hi = np.searchsorted(prices, r.price, "left"), np.searchsorted(prices, r.price, "right")
        assert r.price in prices
        assert lo - 0.001 * n <= r.prob * n <= hi + 0.001 * n


def sampling_rows(spark, root):
    from pricewright.plans import profiling
    return profiling.approximate_price_quantiles(spark, root).collect()


def test_boxcox_lambda_maximises_likelihood(spark, data_dir):
    df = common.train(spark, data_dir)
    fit = profile.fit_boxcox(df, "price")
    x = np.array([r.price for r in df.select("price").collect() if r.price and r.price > 0], dtype=float)
    lx = np.log(x)

    def ll(lam):
        y = lx if lam == 0 else np.expm1(lam * lx) / lam
        return (lam - 1) * lx.sum() - len(x) / 2 * np.log(y.var())

    grid = np.linspace(-5, 5, 10001)
    best = grid[np.argmax([ll(g) for g in grid])]
    assert abs(fit["lam"] - best) <= 0.001 + 1e-9


def test_sample_rows_unique(spark, data_dir):
    rows = sampling.listing_sample(spark, data_dir).collect()
    assert len({r.SaleID for r in rows}) == len(rows) == min(5000, common.train(spark, data_dir).count())


def _brute_nested(train, evals, alpha, min_std):
    """Row-by-row nested encoding of one key ('brand') with pandas, for comparison."""
    import pandas as pd

    def stats(rows, gm, gmed, gsd):
        n = len(rows)
        if n == 0:
            return gm, gmed, gsd, 0.0, 0.0
        std = rows.std(ddof=1) if n >= min_std else gsd
        return (rows.sum() + alpha * gm) / (n + alpha), rows.median(), std, float(n), math.log1p(n)

    out_tr, out_ev = {}, {}
    for o, part in train.groupby("outer_fold"):
        y = part["price"].dropna()
        gm, gmed, gsd = y.mean(), y.median(), y.std(ddof=1)
        for r in part.itertuples():
            if pd.isna(r.brand):
                out_tr[(r.SaleID, o)] = (gm, gmed, gsd, 0.0, 0.0)
                continue
            same = part[(part["brand"] == r.brand) & (part["inner_fold"] != r.inner_fold)]["price"].dropna()
            out_tr[(r.SaleID, o)] = stats(same, gm, gmed, gsd)
        for r in evals[evals["outer_fold"] == o].itertuples():
            same = part[part["brand"] == r.brand]["price"].dropna() if not pd.isna(r.brand) else y.iloc[:0]
            out_ev[(r.SaleID, o)] = stats(same, gm, gmed, gsd)
    return out_tr, out_ev
