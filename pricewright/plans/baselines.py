"""Baseline error report: how far off is a price guessed from the brand's median?

The cheapest useful price model is the brand's median training price.  This
job measures its holdout error per power class, covering scan, cleaning,
aggregation, lookup and metric without fitting a model; any trained model
should beat it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright import functions as X
from pricewright.operators import clean, groups, splits
from pricewright.plans import common
from pricewright.plans import sqlparts as S


def brand_median_baseline_error(spark: SparkSession, root: str, fraction: float = 0.15,
                                seed: int = 42) -> DataFrame:
    """Holdout MAE of the brand-median price guess, per power class and overall ('all')."""
    df = clean.clean_power(common.train(spark, root).where(F.col("price").isNotNull())
                           .select("SaleID", "brand", "power", "price"))
    df = splits.holdout_flag(df, "SaleID", fraction, seed).withColumn("power_bucket", X.bucket_power("power"))
    medians = groups.group_stats(df.where(~F.col("is_valid")), ["brand"], "price", "brand", ["median"])
    scored = (groups.attach(df.where(F.col("is_valid")), medians, ["brand"])
              .select("power_bucket", F.abs(F.col("price") - F.col("brand_median")).alias("err")))
    return (scored.rollup("power_bucket")
            .agg(F.count("err").alias("rows"), F.avg("err").alias("mae"))
            .select(F.coalesce("power_bucket", F.lit("all")).alias("power_bucket"), "rows", "mae"))


_BUCKET = ("CASE WHEN p IS NULL THEN '06_Hypercar_Exotic' WHEN p <= 60 THEN '01_Micro_Electric' "
           "WHEN p <= 100 THEN '02_Economy' WHEN p <= 180 THEN '03_Best_Seller' WHEN p <= 300 THEN '04_Premium' "
           "WHEN p <= 500 THEN '05_Performance' ELSE '06_Hypercar_Exotic' END")

BRAND_MEDIAN_BASELINE_ERROR_SQL = f"""WITH t AS (SELECT SaleID, brand, price, {S.power_step()} AS p0 FROM car_train WHERE price IS NOT NULL),
c AS (SELECT SaleID, brand, price, coalesce(p0, (SELECT quantile_cont(p0, 0.5) FROM t)) AS p,
    row_number() OVER (ORDER BY ('0x' || substr(md5('holdout:42:' || CAST(SaleID AS VARCHAR)), 1, 15))::BIGINT, SaleID)
        <= ceil(0.15 * count(*) OVER ()) AS is_valid FROM t),
m AS (SELECT brand, quantile_cont(price::DOUBLE, 0.5) AS med FROM c WHERE NOT is_valid AND brand IS NOT NULL GROUP BY brand),
e AS (SELECT {_BUCKET} AS power_bucket, abs(price - m.med) AS err FROM c LEFT JOIN m ON c.brand = m.brand WHERE is_valid)
SELECT power_bucket, count(err)::BIGINT AS rows, avg(err) AS mae FROM e GROUP BY power_bucket
UNION ALL SELECT 'all', count(err)::BIGINT, avg(err) FROM e"""
