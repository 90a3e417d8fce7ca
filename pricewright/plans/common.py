"""Shared table loading and fit scheduling for the query jobs."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from pricewright.sources.tables import read_table


def train(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "car_train")


def test(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "car_test")


def feed(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "car_feed")


def predictions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "member_predictions")


def union_all(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


# Session setting: how many model fits may run at once (each caches its own rows).
CONCURRENT_FITS_KEY = "pricewright.concurrentFits"


def run_concurrently(spark: SparkSession, tasks) -> list:
    """Run independent model fits as concurrent Spark jobs; results come back in order.

    A single fit keeps only a few partitions busy per job (a boosting level,
    a network round), so ensemble members run side by side to fill the
    cluster's cores.  Every running fit caches its own training rows, so
    the width is bounded: ``pricewright.concurrentFits`` if set, else the
    default parallelism, at most 8.  Each task is a zero-argument
    callable; the first failure is raised.
    """
    tasks = list(tasks)
    setting = int(spark.conf.get(CONCURRENT_FITS_KEY, "0") or 0)
    width = min(len(tasks), setting or min(8, spark.sparkContext.defaultParallelism))
    if width <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(width) as pool:
        futures = [pool.submit(t) for t in tasks]
        return [f.result() for f in futures]


def output_done(spark: SparkSession, path: str) -> bool:
    """Whether a completed Parquet write (its _SUCCESS marker) is already at ``path``.

    Ensemble members each write their own folder, so a rerun after a lost
    driver resumes with the members that had not finished.
    """
    jvm = spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(path + "/_SUCCESS")
    return marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(marker)
