"""Reproducible samples, holdouts, quantile strata and stratified folds.

Every random choice is a seeded hash of the row key salted by purpose, so
results depend only on the data and the seed, never on partitioning, and
samples, holdouts and folds drawn from one seed are independent.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewright import functions as X

# Bits of the 60-bit hash used to cut the key space into ranges.
_RANGE_SHIFT = 60 - 16
_PREFIX_SHIFT = 60 - 10


def sample_n(df: DataFrame, id_col: str, n: int, seed: int = 42) -> DataFrame:
    """Exactly min(n, rows) distinct rows, uniformly, without replacement.

    A top-n by hash: each task keeps its n smallest and one merge picks the
    final n, so the work is a single scan with a bounded buffer.
    """
    h = X.seeded_hash(id_col, seed, "sample")
    return df.withColumn("__h", h).orderBy("__h", id_col).limit(n).drop("__h")


def holdout_flag(df: DataFrame, id_col: str, fraction: float = 0.15, seed: int = 42,
                 name: str = "is_valid") -> DataFrame:
    """Flag exactly ceil(fraction * rows) rows as validation, chosen by hash.

    Rows are counted per hash range (65,536 ranges, a fixed-size table);
    ranges wholly below the boundary are validation, and only the boundary
    range is ordered to find the exact cut.
    """
    h = X.seeded_hash(id_col, seed, "holdout")
    hashed = df.withColumn("__h", h).withColumn("__r", F.shiftright("__h", _RANGE_SHIFT))
    counts = sorted((r["__r"], r["n"]) for r in
                    hashed.groupBy("__r").agg(F.count(F.lit(1)).alias("n")).collect())
    total = sum(n for _, n in counts)
    k = math.ceil(fraction * total - 1e-9)
    if k <= 0:
        return hashed.withColumn(name, F.lit(False)).drop("__h", "__r")
    seen, boundary, need = 0, None, 0
    for r, n in counts:
        if seen + n >= k:
            boundary, need = r, k - seen
            break
        seen += n
    cut = (hashed.where(F.col("__r") == boundary).select("__h", id_col)
           .orderBy("__h", id_col).limit(need).orderBy(F.desc("__h"), F.desc(id_col)).first())
    ch, cid = cut["__h"], cut[id_col]
    valid = ((F.col("__r") < boundary)
             | ((F.col("__r") == boundary)
                & ((F.col("__h") < ch) | ((F.col("__h") == ch) & (F.col(id_col) <= F.lit(cid))))))
    return hashed.withColumn(name, valid).drop("__h", "__r")


def holdout_split(df: DataFrame, id_col: str, fraction: float = 0.15, seed: int = 42) -> DataFrame:
    """Tag each row 'train' or 'valid'; exactly ceil(fraction * rows) are 'valid'."""
    flagged = holdout_flag(df, id_col, fraction, seed)
    return flagged.withColumn("split", F.when(F.col("is_valid"), "valid").otherwise("train")).drop("is_valid")


def quantile_edges(df: DataFrame, col: str, q: int = 10) -> list[float]:
    """Distinct interpolated quantile edges at 0, 1/q, ..., 1."""
    probs = [i / q for i in range(q + 1)]
    edges = df.agg(F.percentile(F.col(col).cast("double"),
                                F.array(*[F.lit(p) for p in probs]))).first()[0]
    return sorted(set(edges)) if edges else []


def quantile_bin(c: str | Column, edges: Sequence[float]) -> Column:
    """Zero-based right-closed bin: the number of interior edges below the value."""
    x = X.col_of(c)
    interior = list(edges[1:-1])
    expr = F.lit(0)
    for e in interior:
        expr = expr + F.when(x > F.lit(e), 1).otherwise(0)
    return F.when(x.isNotNull(), expr.cast("int"))


def stratified_folds(df: DataFrame, id_col: str, strata: str, k: int = 5, seed: int = 42,
                     purpose: str = "fold") -> DataFrame:
    """Assign folds 0..k-1, balanced within each stratum, shuffled by seed.

    Within a stratum, rows are ranked by hash; fold = rank mod k, so fold
    sizes differ by at most one.  The rank is computed inside
    (stratum, hash prefix) groups plus the size of the lower prefixes, taken
    from a small count table, so no single task ranks a whole stratum.
    """
    h = X.seeded_hash(id_col, seed, purpose)
    hashed = (df.withColumn("__h", h)
              .withColumn("__p", F.shiftright("__h", _PREFIX_SHIFT))
              .withColumn("__s", F.coalesce(F.col(strata).cast("bigint"), F.lit(-1))))
    counts = hashed.groupBy("__s", "__p").agg(F.count(F.lit(1)).alias("__n"))
    lower = Window.partitionBy("__s").orderBy("__p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("__off", F.coalesce(F.sum("__n").over(lower), F.lit(0))).drop("__n")
    # The offset table has at most (strata x 1,024) rows, a size fixed by
    # the stratum count, so broadcasting it is safe at any table size.
    inner = Window.partitionBy("__s", "__p").orderBy("__h", id_col)
    ranked = (hashed.join(F.broadcast(offsets), ["__s", "__p"])
              .withColumn("__rank", F.col("__off") + F.row_number().over(inner) - 1))
    return (ranked.withColumn("fold", (F.col("__rank") % k).cast("int"))
            .drop("__h", "__p", "__s", "__off", "__rank"))
