"""Price ranges around predictions, calibrated on out-of-fold errors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright import functions as X
from pricewright.operators.ranks import exact_quantiles, number_rows
from pricewright.plans import common

BANDS = 10
#: Shares of the true prices below a range's ends.
TAILS = (0.05, 0.95)


def calibration_bands(points: DataFrame) -> DataFrame:
    """``band, top, low_ratio, high_ratio`` from listings with a true and a predicted price.

    Listings are cut into equally large bands by predicted price, ties by
    ``SaleID``.  ``top`` is a band's highest predicted price; the ratios are the
    tail quantiles of true by predicted price.
    """
    numbered = number_rows(points, ["point", "SaleID"])
    rows = numbered.count()
    banded = numbered.select(F.floor(BANDS * F.col("number") / F.lit(rows)).cast("int").alias("band"), "point",
                             (F.col("price") / F.col("point")).alias("ratio"))
    tails = exact_quantiles(banded, "band", "ratio", TAILS)
    return banded.groupBy("band").agg(F.max("point").alias("top")).join(tails, "band").select(
        "band", "top", F.col("quantiles")[0].alias("low_ratio"), F.col("quantiles")[1].alias("high_ratio"))


def with_ranges(points: DataFrame, bands: DataFrame) -> DataFrame:
    """``SaleID, price, band, low, high`` for predicted prices, from the ranges of their band.

    A price belongs to the lowest band that reaches up to it, or to the highest.
    Without any bands the ranges are null.
    """
    table = bands.agg(F.array_sort(F.collect_list(F.struct("band", "top", "low_ratio", "high_ratio"))).alias("bands"))
    # One row with at most ten bands.
    fitting = F.filter("bands", lambda b: b["top"] >= F.col("point"))
    band = F.coalesce(F.get(fitting, F.lit(0)), F.element_at(F.when(F.size("bands") > 0, F.col("bands")), -1))
    return points.join(F.broadcast(table)).withColumn("b", band).select(
        "SaleID", F.col("point").alias("price"), F.col("b.band").alias("band"),
        (F.col("point") * F.col("b.low_ratio")).alias("low"), (F.col("point") * F.col("b.high_ratio")).alias("high"))


def price_range_job(spark: SparkSession, root: str) -> DataFrame:
    """A price range for every test listing that about nine in ten true prices fall into."""
    points = common.predictions(spark, root).where("SaleID is not null").groupBy("split", "SaleID").agg(
        X.floor_at(F.avg("prediction")).alias("point"), F.max("price").alias("price"))
    known = points.where("split = 'oof' and price is not null and point is not null")
    return with_ranges(points.where("split = 'test'"), calibration_bands(known))


PRICE_RANGE_JOB_SQL = """
WITH points AS (
    SELECT split, SaleID, greatest(avg(prediction), 1.0) AS point, max(price) AS price
    FROM member_predictions WHERE SaleID IS NOT NULL GROUP BY split, SaleID),
numbered AS (
    SELECT *, row_number() OVER (ORDER BY point, SaleID) - 1 AS number, count(*) OVER () AS n
    FROM points WHERE split = 'oof' AND price IS NOT NULL AND point IS NOT NULL),
bands AS (
    SELECT CAST(10 * number // n AS INTEGER) AS band, max(point) AS top,
           quantile_cont(price / point, 0.05) AS low_ratio, quantile_cont(price / point, 0.95) AS high_ratio
    FROM numbered GROUP BY 1),
placed AS (
    SELECT SaleID, point, coalesce((SELECT min(band) FROM bands WHERE top >= point), (SELECT max(band) FROM bands)) AS band
    FROM points WHERE split = 'test')
SELECT SaleID, point AS price, band, point * low_ratio AS low, point * high_ratio AS high
FROM placed LEFT JOIN bands USING (band)
"""
