"""Profiling operators: schema overview, summaries, quantiles, shape and correlation.

Each profile is one aggregate over the table (or one per table), unpivoted
into a long report.  Results are per column, so they stay tiny whatever the
row count.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricewright.operators import ranks, stats

QUARTILES = [0.25, 0.5, 0.75]


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """bigint and double columns, in table order."""
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, (T.LongType, T.DoubleType)) and f.name not in exclude]


def overview(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table and column: position, name, short type, rows and columns."""
    parts = []
    for name, df in tables.items():
        meta = spark.createDataFrame(
            [(name, i + 1, f.name, f.dataType.simpleString(), len(df.columns))
             for i, f in enumerate(df.schema.fields)],
            "table string, position int, column string, type string, columns int")
        counts = df.agg(F.count(F.lit(1)).alias("rows")).withColumn("table", F.lit(name))
        parts.append(meta.join(F.broadcast(counts), "table"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table", "position", "column", "type", "rows", "columns")


def _unpivot_struct(row_cols: list[str], fields: list[str]) -> F.Column:
    return F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), *[F.col(f"{c}__{f}").alias(f) for f in fields])
        for c in row_cols]))


def describe(df: DataFrame, cols: Sequence[str], exact: bool = True) -> DataFrame:
    """count, mean, sample std, min, quartiles and max per column.

    Values are unpivoted in-stage and grouped by column name, so each
    column's summary is a separate, partially aggregated group.  Exact
    quartiles order only the few values around each of them.
    """
    x = F.col("value")
    long = long_values(df, cols)
    stats_ = long.groupBy("column").agg(
        F.count(x).alias("count"), F.avg(x).alias("mean"), F.stddev_samp(x).alias("std"), F.min(x).alias("min"),
        F.max(x).alias("max"), *([] if exact else [F.percentile_approx(x, QUARTILES, 10000).alias("quantiles")]))
    if exact:
        stats_ = stats_.join(ranks.exact_quantiles(long, "column", "value", QUARTILES).drop("n"), "column")
    q = F.col("quantiles")
    return stats_.select("column", "count", "mean", "std", "min", q[0].alias("p25"), q[1].alias("p50"),
                         q[2].alias("p75"), "max")


def missing_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Null count and share per column that has any, ranked within each table."""
    parts = []
    for name, df in tables.items():
        aggs = [F.count(F.lit(1)).alias("__rows")]
        aggs += [F.count_if(F.col(c).isNull()).alias(f"{c}__nulls") for c in df.columns]
        wide = df.agg(*aggs)
        parts.append(wide.select(F.lit(name).alias("table"), F.col("__rows").alias("rows"),
                                 _unpivot_struct(df.columns, ["nulls"])))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    w = Window.partitionBy("table").orderBy(F.desc("nulls"), "column")
    return (out.where(F.col("nulls") > 0)
            .select("table", "column", "nulls",
                    (F.lit(100.0) * F.col("nulls") / F.col("rows")).alias("pct"))
            .withColumn("rank", F.row_number().over(w)))


def quantiles(df: DataFrame, col: str, probs: Sequence[float], exact: bool = True,
              accuracy: int = 10000) -> DataFrame:
    """Quantiles of a column: linear interpolation, or a bounded-rank-error sketch."""
    x = F.col(col).cast("double")
    arr = F.array(*[F.lit(float(p)) for p in probs])
    q = F.percentile(x, arr) if exact else F.percentile_approx(x, list(probs), accuracy)
    return (df.agg(q.alias("q"))
            .select(F.inline(F.arrays_zip(arr.alias("prob"), F.col("q").alias(col)))))


def threshold_report(df: DataFrame, checks: Sequence[tuple[str, str, str, float]]) -> DataFrame:
    """Count and share of rows meeting each named comparison; null meets none."""
    ops = {"==": lambda c, v: c == v, ">": lambda c, v: c > v,
           "<=": lambda c, v: c <= v, ">=": lambda c, v: c >= v, "<": lambda c, v: c < v}
    aggs = [F.count(F.lit(1)).alias("__rows")]
    aggs += [F.count_if(F.coalesce(ops[op](F.col(c), F.lit(v)), F.lit(False))).alias(f"{name}__count")
             for name, c, op, v in checks]
    wide = df.agg(*aggs)
    long = wide.select(F.col("__rows").alias("rows"),
                       _unpivot_struct([n for n, *_ in checks], ["count"]))
    return long.select(F.col("column").alias("check"), "count",
                       (F.col("count") / F.col("rows")).alias("share"))


def shape_moments(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """n, bias-corrected skewness G1 and excess kurtosis G2 per column."""
    m = long_values(df, cols).groupBy("column").agg(*stats.moment_aggs(F.col("value"), ""))
    return m.select(
        "column", F.col("n").cast("bigint").alias("n"),
        stats.corrected_skewness(F.col("n"), F.col("g1"), F.col("m2")).alias("skewness"),
        stats.corrected_kurtosis(F.col("n"), F.col("g2"), F.col("m2")).alias("kurtosis"))


def placeholder_report(tables: dict[str, DataFrame], token: str = "-") -> DataFrame:
    """Count and share of an exact placeholder token in every string column."""
    parts = []
    for name, df in tables.items():
        text_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
        if not text_cols:
            continue
        aggs = [F.count(F.lit(1)).alias("__rows")]
        aggs += [F.count_if(F.col(c) == F.lit(token)).alias(f"{c}__count") for c in text_cols]
        wide = df.agg(*aggs)
        parts.append(wide.select(F.lit(name).alias("table"), F.col("__rows").alias("rows"),
                                 _unpivot_struct(text_cols, ["count"])))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return (out.where(F.col("count") > 0)
            .select("table", "column", "count", (F.col("count") / F.col("rows")).alias("share")))


def long_values(df: DataFrame, cols: Sequence[str], extra: Sequence[str] = ()) -> DataFrame:
    """(column, value) rows for each listed column, value as double."""
    return df.select(*extra, F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value"))
        for c in cols])))


def value_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows per non-null value of each column, with the column's distinct count."""
    counts = (long_values(df, cols).where(F.col("value").isNotNull())
              .groupBy("column", "value").agg(F.count(F.lit(1)).alias("rows")))
    w = Window.partitionBy("column")
    return counts.withColumn("distinct", F.count(F.lit(1)).over(w))


def target_by_category(df: DataFrame, cols: Sequence[str], target: str) -> DataFrame:
    """Median target per category value, ranked highest first (nulls last)."""
    med = (long_values(df, cols, [target]).where(F.col("value").isNotNull())
           .groupBy("column", "value")
           .agg(F.count(F.lit(1)).alias("rows"),
                F.median(F.col(target).cast("double")).alias(f"median_{target}")))
    w = Window.partitionBy("column").orderBy(F.desc_nulls_last(f"median_{target}"), "value")
    return med.withColumn("rank", F.row_number().over(w))


def histogram(spark: SparkSession, df: DataFrame, cols: Sequence[str], bins: int = 100) -> DataFrame:
    """Equal-width bins over [min, max] per column; the last bin holds the max.

    Empty bins are included.  A constant column gives one bin with lo = hi.
    """
    ranges = df.agg(*[F.min(F.col(c).cast("double")).alias(f"{c}__lo") for c in cols],
                    *[F.max(F.col(c).cast("double")).alias(f"{c}__hi") for c in cols]).first()
    parts = []
    for c in cols:
        lo, hi = ranges[f"{c}__lo"], ranges[f"{c}__hi"]
        if lo is None:
            continue
        x = F.col(c).cast("double")
        vals = df.select(x.alias("x")).where(F.col("x").isNotNull())
        if lo == hi:
            parts.append(vals.agg(F.count(F.lit(1)).alias("count")).select(
                F.lit(c).alias("column"), F.lit(0).alias("bin"), F.lit(lo).alias("lo"),
                F.lit(hi).alias("hi"), "count"))
            continue
        w = (hi - lo) / bins
        b = F.floor((F.col("x") - F.lit(lo)) / F.lit(w)).cast("int")
        # Correct rounding so bin i is exactly [lo + i*w, lo + (i+1)*w).
        b = (F.when(F.col("x") < F.lit(lo) + b * F.lit(w), b - 1)
             .when(F.col("x") >= F.lit(lo) + (b + 1) * F.lit(w), b + 1).otherwise(b))
        b = F.least(F.greatest(b, F.lit(0)), F.lit(bins - 1))
        counts = vals.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
        grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
        parts.append(grid.join(counts, "bin", "left").select(
            F.lit(c).alias("column"), "bin",
            (F.lit(lo) + F.col("bin") * F.lit(w)).alias("lo"),
            (F.lit(lo) + (F.col("bin") + 1) * F.lit(w)).alias("hi"),
            F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def box_stats(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Quartiles, 1.5-IQR fences, whiskers and outlier counts per column."""
    qrow = {r["column"]: r["quantiles"] for r in
            ranks.exact_quantiles(long_values(df, cols), "column", "value", QUARTILES).collect()}
    aggs, meta = [], {}
    for c in cols:
        if qrow.get(c) is None:
            continue
        q1, med, q3 = qrow[c]
        iqr = q3 - q1
        lo_f, hi_f = q1 - 1.5 * iqr, q3 + 1.5 * iqr
        meta[c] = (q1, med, q3, lo_f, hi_f)
        x = F.col(c).cast("double")
        aggs += [F.min(F.when(x >= lo_f, x)).alias(f"{c}__wlo"),
                 F.max(F.when(x <= hi_f, x)).alias(f"{c}__whi"),
                 F.count_if((x < lo_f) | (x > hi_f)).alias(f"{c}__out")]
    wide = df.agg(*aggs)
    structs = [F.struct(F.lit(c).alias("column"), F.lit(q1).alias("q1"), F.lit(med).alias("median"),
                        F.lit(q3).alias("q3"), F.lit(lo_f).alias("lo_fence"), F.lit(hi_f).alias("hi_fence"),
                        F.col(f"{c}__wlo").alias("whisker_lo"), F.col(f"{c}__whi").alias("whisker_hi"),
                        F.col(f"{c}__out").alias("outliers"))
               for c, (q1, med, q3, lo_f, hi_f) in meta.items()]
    return wide.select(F.inline(F.array(*structs)))


def qq_grid(points: int = 100) -> list[tuple[int, float, float]]:
    """(i, p_i, standard normal quantile of p_i) with p_i = (i - 0.5) / points."""
    nd = NormalDist()
    return [(i, (i - 0.5) / points, nd.inv_cdf((i - 0.5) / points)) for i in range(1, points + 1)]


def qq_table(spark: SparkSession, df: DataFrame, x, points: int = 100) -> DataFrame:
    """Normal Q-Q table of an expression on a fixed grid, with its least-squares line."""
    grid = qq_grid(points)
    probs = F.array(*[F.lit(p) for _, p, _ in grid])
    data_q = df.agg(F.percentile(x, probs).alias("q"))
    grid_df = spark.createDataFrame(grid, "i int, prob double, normal_q double")
    table = (data_q.select(F.posexplode("q").alias("pos", "data_q"))
             .select((F.col("pos") + 1).alias("i"), "data_q")
             .join(grid_df, "i"))
    # The grid has a fixed number of points, so one window over it is small.
    whole = Window.partitionBy()
    return table.select("i", "prob", "normal_q", "data_q",
                        F.regr_slope("data_q", "normal_q").over(whole).alias("slope"),
                        F.regr_intercept("data_q", "normal_q").over(whole).alias("intercept"))


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson r for every pair a < b in column order, each over rows with both present.

    Null-free inputs take one tree-aggregated pass for the whole matrix;
    otherwise each pair is computed in long form over its complete rows.
    """
    full = stats.null_free_correlations(df, cols)
    if full is not None:
        n, m = full
        rows = [(a, b, n, m[i][j]) for i, a in enumerate(cols) for j, b in enumerate(cols) if j > i]
        return df.sparkSession.createDataFrame(rows, "col_a string, col_b string, rows bigint, r double")
    pairs = [(a, F.col(a), b, F.col(b)) for i, a in enumerate(cols) for b in cols[i + 1:]]
    return stats.pairwise_correlations(df, pairs)


def target_correlation(df: DataFrame, cols: Sequence[str], target: str) -> DataFrame:
    """Each column's r with the target, ranked by signed r descending, nulls last."""
    pairs = [(c, F.col(c), target, F.col(target)) for c in cols]
    r = stats.pairwise_correlations(df, pairs).select(F.col("col_a").alias("column"), "r")
    w = Window.orderBy(F.desc_nulls_last("r"), "column")
    return r.withColumn("rank", F.row_number().over(w))


def _boxcox_var(lx, lam: float):
    """Population variance of the Box-Cox transform, given lx = ln x."""
    y = lx if lam == 0 else F.expm1(F.lit(lam) * lx) / F.lit(lam)
    return F.var_pop(y)


def fit_boxcox(df: DataFrame, col: str, lo: float = -5.0, hi: float = 5.0,
               tol: float = 1e-4, points: int = 21) -> dict:
    """Box-Cox exponent maximising the profile log-likelihood over [lo, hi].

    Each round scores a grid of candidate exponents in one aggregate over
    ln x; the grid then narrows tenfold around the best point until its
    spacing is below ``tol``.  Only per-candidate variances reach the driver.
    """
    x = F.col(col).cast("double")
    pos = df.where(x > 0).select(F.log(x).alias("lx"))
    base = pos.agg(F.count(F.lit(1)).alias("n"), F.sum("lx").alias("slog")).first()
    n, slog = base["n"], base["slog"]
    if not n:
        return {"lam": None, "loglik": None, "n": 0}

    def loglik(lam, var):
        if var is None or var <= 0 or math.isnan(var) or math.isinf(var):
            return -math.inf
        return (lam - 1) * slog - n / 2.0 * math.log(var)

    a, b = lo, hi
    while True:
        step = (b - a) / (points - 1)
        lams = [a + i * step for i in range(points)]
        row = pos.agg(*[_boxcox_var(F.col("lx"), lam).alias(f"v{i}")
                        for i, lam in enumerate(lams)]).first()
        best = max(((lam, loglik(lam, row[f"v{i}"])) for i, lam in enumerate(lams)),
                   key=lambda t: t[1])
        if step < tol:
            return {"lam": best[0], "loglik": best[1], "n": n}
        a, b = max(lo, best[0] - step), min(hi, best[0] + step)


def normality_test(df: DataFrame, col: str) -> DataFrame:
    """Jarque-Bera on all non-null values from population g1 and g2."""
    x = F.col(col).cast("double")
    m = df.agg(*stats.moment_aggs(x, ""))
    ok = F.col("m2") > 0
    jb = F.col("n") / 6.0 * (F.col("g1") * F.col("g1") + F.col("g2") * F.col("g2") / 4.0)
    return m.select(F.col("n").cast("bigint").alias("n"),
                    F.when(ok, F.col("g1")).alias("g1"), F.when(ok, F.col("g2")).alias("g2"),
                    F.when(ok, jb).alias("jb"), F.when(ok, F.exp(-jb / 2.0)).alias("p_value"))
