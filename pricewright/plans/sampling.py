"""Sampling, holdout, strata and fold jobs over the training listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricewright.operators import splits
from pricewright.plans import common


def listing_sample(spark: SparkSession, root: str, n: int = 5000, seed: int = 42) -> DataFrame:
    """Exactly min(n, rows) listings drawn uniformly by seeded hash."""
    return splits.sample_n(common.train(spark, root).select("SaleID", "price"), "SaleID", n, seed)


def _hash_sql(purpose: str, seed: int = 42) -> str:
    return f"('0x' || substr(md5('{purpose}:{seed}:' || CAST(SaleID AS VARCHAR)), 1, 15))::BIGINT"


LISTING_SAMPLE_SQL = f"SELECT SaleID, price FROM car_train ORDER BY {_hash_sql('sample')}, SaleID LIMIT 5000"


def holdout_split(spark: SparkSession, root: str, fraction: float = 0.15, seed: int = 42) -> DataFrame:
    """'train' / 'valid' tag with exactly ceil(fraction * rows) validation listings."""
    return splits.holdout_split(common.train(spark, root).select("SaleID"), "SaleID", fraction, seed)


HOLDOUT_SPLIT_SQL = f"""SELECT SaleID, CASE WHEN row_number() OVER (ORDER BY {_hash_sql('holdout')}, SaleID)
    <= ceil(0.15 * count(*) OVER ()) THEN 'valid' ELSE 'train' END AS split FROM car_train"""


def price_deciles(spark: SparkSession, root: str) -> DataFrame:
    """Zero-based right-closed price decile with repeated edges merged."""
    df = common.train(spark, root)
    edges = splits.quantile_edges(df, "price", 10)
    return df.select("SaleID", splits.quantile_bin("price", edges).alias("price_bin"))


_EDGES_SQL = """(SELECT list_sort(list_distinct(quantile_cont(price::DOUBLE, [0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]))) AS e
    FROM car_train)"""
_BIN_SQL = "CASE WHEN price IS NOT NULL THEN len(list_filter(e[2:len(e) - 1], lambda x: x < price))::INTEGER END"

PRICE_DECILES_SQL = f"SELECT SaleID, {_BIN_SQL} AS price_bin FROM car_train, {_EDGES_SQL} q"


def stratified_fold_assignment(spark: SparkSession, root: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Five folds balanced within price deciles, shuffled by seeded hash."""
    df = common.train(spark, root)
    edges = splits.quantile_edges(df, "price", 10)
    binned = df.select("SaleID", splits.quantile_bin("price", edges).alias("price_bin"))
    return splits.stratified_folds(binned, "SaleID", "price_bin", k, seed).select("SaleID", "price_bin", "fold")


STRATIFIED_FOLD_ASSIGNMENT_SQL = f"""WITH b AS (SELECT SaleID, {_BIN_SQL} AS price_bin FROM car_train, {_EDGES_SQL} q)
SELECT SaleID, price_bin, ((row_number() OVER (PARTITION BY price_bin ORDER BY {_hash_sql('fold')}, SaleID) - 1) % 5)::INTEGER AS fold
FROM b"""
