"""Small worked cases for the cleaning, feature, statistics and blending rules."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from pricewright import functions as X
from pricewright.operators import clean, profile, splits


def test_date_parts_keep_invalid_months(spark):
    df = spark.createDataFrame([(20070009,), (20160229,), (20150229,), (2016011,), (None,)], "d bigint")
    rows = df.select(X.date_year("d").alias("y"), X.date_month("d").alias("m"),
                     X.parse_yyyymmdd("d").alias("dt")).collect()
    assert (rows[0].y, rows[0].m, rows[0].dt) == (2007, 0, None)
    assert rows[1].dt is not None and rows[2].dt is None
    assert (rows[3].y, rows[3].m, rows[3].dt) == (None, None, None)
    assert rows[4].y is None


def test_age_years_floor_negative_days(spark):
    df = spark.createDataFrame([(-1,), (0,), (364,), (365,)], "d int")
    assert [r[0] for r in df.select(X.age_years("d")).collect()] == [-1, 0, 0, 1]


def test_km_per_year_null_on_zero_or_missing_days(spark):
    df = spark.createDataFrame([(15.0, 730), (15.0, 0), (15.0, None)], "k double, d int")
    out = [r[0] for r in df.select(X.safe_ratio("k", F.col("d") / F.lit(365.0))).collect()]
    assert out[0] == pytest.approx(7.5) and out[1] is None and out[2] is None


def test_power_cleaning_golden(spark):
    df = spark.createDataFrame([(i, p) for i, p in enumerate([0, 50, 100, 200, 5000])], "SaleID long, power long")
    out = [r.power for r in clean.clean_power(df).orderBy("SaleID").collect()]
    assert out == [150.0, 50.0, 100.0, 200.0, 600.0]


def test_mode_fill_smallest_on_tie(spark):
    df = spark.createDataFrame([(2.0,), (2.0,), (1.0,), (1.0,), (None,)], "fuelType double")
    assert [r[0] for r in clean.impute_mode(df, ["fuelType"]).collect()][-1] == 1.0


def test_row_std_skips_nulls(spark):
    df = spark.createDataFrame([(1.0, 2.0, 3.0, None), (1.0, None, None, None)], "a double, b double, c double, d double")
    out = [r[0] for r in df.select(X.row_std(["a", "b", "c", "d"])).collect()]
    assert out[0] == pytest.approx(1.0) and out[1] is None


@pytest.mark.parametrize("fn,values,expected", [
    (X.bucket_power, [60.0, 60.5, 500.0, 501.0, None], ["01", "02", "05", "06", "06"]),
    (X.bucket_kilometer, [0.05, 0.1, 10.0, 20.0, None], ["01", "02", "06", "07", "07"]),
    (X.bucket_age, [None, -1.0, 1.0, 12.0, 13.0], ["00", "01", "01", "05", "06"]),
    (X.bucket_usage, [None, -3.0, 0.5, 2.9, 3.0], ["00", "01", "02", "03", "04"]),
])
def test_buckets(spark, fn, values, expected):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    assert [r[0][:2] for r in df.select(fn("x")).collect()] == expected


def test_damage_coercion_rejects_non_numbers(spark):
    # Made-up damage flags, including deliberately malformed text.
    texts = ["0.0", "1.0", " 1.0 ", "-", "", None, "nan", "NaN", "Infinity", "1.0d", "0x1p3", "abc", "2.5"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    out = [r[0] for r in df.select(X.coerce_numeric("s")).collect()]
    assert out == [0.0, 1.0, 1.0, None, None, None, None, None, None, None, None, None, 2.5]


def test_quantiles_and_moments_golden(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 2, 3, 3, 10]], "x double")
    q = {r.prob: r.x for r in profile.quantiles(df, "x", [0.5, 0.9]).collect()}
    assert q[0.5] == pytest.approx(2.5) and q[0.9] == pytest.approx(6.5)
    m = profile.shape_moments(df, ["x"]).first()
    assert m.skewness == pytest.approx(2.159962, abs=1e-6) and m.kurtosis == pytest.approx(4.965499, abs=1e-6)


def test_constant_column_moments_are_zero(spark):
    df = spark.createDataFrame([(5.0,)] * 6, "x double")
    m = profile.shape_moments(df, ["x"]).first()
    assert m.skewness == 0.0 and m.kurtosis == 0.0


def test_quantile_bins_merge_edges(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 1, 1, 1, 2, 3, 4, 5, 6]], "x double")
    edges = splits.quantile_edges(df, "x", 4)
    assert edges == [1.0, 2.0, 4.0, 6.0]
    bins = [r[0] for r in df.select(splits.quantile_bin("x", edges)).collect()]
    assert bins == [0, 0, 0, 0, 0, 1, 1, 2, 2]


def _encoding_rows(spark):
    rows = [(1, "A", 100.0), (2, "A", 200.0), (3, "A", 300.0), (4, "A", 400.0), (5, "A", 500.0),
            (6, "B", 1000.0), (7, "B", 2000.0), (8, None, 300.0)]
    return spark.createDataFrame(rows, "id long, key string, price double").withColumn(
        "fold", (F.col("id") % 2).cast("int"))
