"""Helpers that several corpus operators use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.session import scratch_path


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One Parquet table of a data folder."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared scratch folder and read it back.

    Later stages then start from files that every executor can read, so a
    lost executor costs only its running tasks.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, or a longer one if ``df`` has such a column already."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name = f"{name}_"
    return name


def bounded_sample(df: DataFrame, keys: list[str], max_rows: int) -> DataFrame:
    """About ``max_rows`` rows, spread evenly by a hash of ``keys``; all if fewer.

    Rows with equal ``keys`` count as one, and one of them is returned, so a
    value that many rows share takes no more room than any other.
    """
    mark = F.xxhash64(*keys)
    rows = df.select(mark.alias("mark")).distinct().count()
    if rows > max_rows:
        df = df.where(F.pmod(mark, F.lit(1 << 30)) < int(max_rows / rows * (1 << 30)))
    return df.dropDuplicates(keys)


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest member of every node's component: ``(node, component)``.

    ``links`` has two long columns ``a`` and ``b``.  The rounds alternate
    between pointing each node's larger neighbours at its smallest neighbour
    (large star) and doing the same with its smaller neighbours (small star),
    until every node points at the smallest one of its component (Kiveris et
    al. 2014).  Minima are aggregated before they are joined back, so a node
    with very many links is never gathered in one task.  Nodes that occur
    only in links to themselves are left out.
    """
    def measured(edges: DataFrame) -> tuple[DataFrame, tuple]:
        kept = stored(edges.distinct(), "components")
        return kept, tuple(kept.select(
            F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges, state = measured(links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    while state[0]:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = (both.join(lowest, "a").where("b > a")
                 .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(lowest, "a").where("b > low")
                 .select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .unionByName(lowest.withColumnRenamed("low", "b")))
        edges, now = measured(small)
        if now == state:
            break
        state = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
