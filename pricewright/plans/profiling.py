"""Profiling jobs over the listing tables: the numbers behind the price study."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricewright import functions as X
from pricewright import presets
from pricewright.operators import clean, profile
from pricewright.operators import stats
from pricewright.plans import common
from pricewright.plans.common import union_all
from pricewright.sources.tables import read_table, listing_schema

TRAIN_NUMERIC = [f.name for f in listing_schema(True).fields
                 if isinstance(f.dataType, (T.LongType, T.DoubleType)) and f.name != "SaleID"]


def table_overview(spark: SparkSession, root: str) -> DataFrame:
    """Schema and size of every input table."""
    names = ["car_train", "car_test", "car_feed", "member_predictions"]
    return profile.overview(spark, {n: read_table(spark, root, n, validate=False) for n in names})


def column_describe(spark: SparkSession, root: str) -> DataFrame:
    """count, mean, std, min, quartiles and max of every numeric training column."""
    df = common.train(spark, root)
    return profile.describe(df, profile.numeric_columns(df, exclude=["SaleID"]))


COLUMN_DESCRIBE_SQL = union_all([
    f"""SELECT '{c}' AS "column", count({c})::BIGINT AS count, avg({c}::DOUBLE) AS mean,
    stddev_samp({c}::DOUBLE) AS std, min({c})::DOUBLE AS min,
    quantile_cont({c}::DOUBLE, 0.25) AS p25, quantile_cont({c}::DOUBLE, 0.5) AS p50,
    quantile_cont({c}::DOUBLE, 0.75) AS p75, max({c})::DOUBLE AS max FROM car_train"""
    for c in TRAIN_NUMERIC])


def missing_report(spark: SparkSession, root: str) -> DataFrame:
    """Columns with true nulls, how many and what share, largest first per table."""
    return profile.missing_report({"car_train": common.train(spark, root),
                                   "car_test": common.test(spark, root)})


def _missing_sql(table: str, cols: list[str]) -> str:
    unions = union_all([f"SELECT '{c}' AS c, count(*) - count({c}) AS nulls, count(*) AS n FROM {table}"
                        for c in cols])
    return f"""SELECT '{table}' AS "table", c AS "column", nulls::BIGINT AS nulls,
    100.0 * nulls / n AS pct,
    (row_number() OVER (ORDER BY nulls DESC, c))::INTEGER AS rank
    FROM ({unions}) WHERE nulls > 0"""


MISSING_REPORT_SQL = union_all([
    _missing_sql("car_train", [f.name for f in listing_schema(True).fields]),
    _missing_sql("car_test", [f.name for f in listing_schema(False).fields]),
])


def price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact interpolated price quantiles at the study's probabilities."""
    return profile.quantiles(common.train(spark, root), "price", presets.PRICE_PROBS)


PRICE_QUANTILES_SQL = union_all([
    f"SELECT {p}::DOUBLE AS prob, quantile_cont(price::DOUBLE, {p}) AS price FROM car_train"
    for p in presets.PRICE_PROBS])


def approximate_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Price quantiles from a mergeable sketch with rank error below 0.0001 * n."""
    return profile.quantiles(common.train(spark, root), "price", presets.PRICE_PROBS,
                             exact=False, accuracy=10000)


def threshold_report(spark: SparkSession, root: str) -> DataFrame:
    """Counts and shares of the suspicious power and price values."""
    return profile.threshold_report(common.train(spark, root), presets.THRESHOLD_CHECKS)


THRESHOLD_REPORT_SQL = union_all([
    f"""SELECT '{name}' AS "check", count(*) FILTER (WHERE {c} {'=' if op == '==' else op} {v})::BIGINT AS count,
    (count(*) FILTER (WHERE {c} {'=' if op == '==' else op} {v}))::DOUBLE / count(*) AS share FROM car_train"""
    for name, c, op, v in presets.THRESHOLD_CHECKS])


def shape_moments(spark: SparkSession, root: str) -> DataFrame:
    """Bias-corrected skewness and excess kurtosis of the main numeric columns."""
    return profile.shape_moments(common.train(spark, root), presets.PROFILE_COLUMNS)


SHAPE_MOMENTS_SQL = union_all([
    f"""SELECT '{c}' AS "column", count({c})::BIGINT AS n,
    CASE WHEN count({c}) < 3 THEN NULL WHEN var_pop({c}::DOUBLE) = 0 THEN 0.0 ELSE skewness({c}::DOUBLE) END AS skewness,
    CASE WHEN count({c}) < 4 THEN NULL WHEN var_pop({c}::DOUBLE) = 0 THEN 0.0 ELSE kurtosis({c}::DOUBLE) END AS kurtosis
    FROM car_train""" for c in presets.PROFILE_COLUMNS])


def placeholder_report(spark: SparkSession, root: str) -> DataFrame:
    """How often '-' stands in for a missing value in each text column."""
    return profile.placeholder_report({"car_train": common.train(spark, root),
                                       "car_test": common.test(spark, root)})


PLACEHOLDER_REPORT_SQL = f"""SELECT * FROM ({union_all([
    f'''SELECT '{t}' AS "table", 'notRepairedDamage' AS "column",
    count(*) FILTER (WHERE notRepairedDamage = '-')::BIGINT AS count,
    (count(*) FILTER (WHERE notRepairedDamage = '-'))::DOUBLE / count(*) AS share FROM {t}'''
    for t in ("car_train", "car_test")])}) WHERE count > 0"""


def value_counts(spark: SparkSession, root: str) -> DataFrame:
    """Frequency of every value of the coded columns, with distinct counts."""
    return profile.value_counts(common.train(spark, root), presets.CODED_COLUMNS)


VALUE_COUNTS_SQL = union_all([
    f"""SELECT '{c}' AS "column", {c}::DOUBLE AS value, count(*)::BIGINT AS rows,
    (count(*) OVER ())::BIGINT AS "distinct" FROM car_train WHERE {c} IS NOT NULL GROUP BY {c}"""
    for c in presets.CODED_COLUMNS])


def price_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Median price per categorical value, most expensive first."""
    return profile.target_by_category(common.train(spark, root), presets.CATEGORY_COLUMNS, "price")


PRICE_BY_CATEGORY_SQL = union_all([
    f"""SELECT "column", value, rows, median_price,
    (row_number() OVER (ORDER BY median_price DESC NULLS LAST, value))::INTEGER AS rank FROM (
    SELECT '{c}' AS "column", {c}::DOUBLE AS value, count(*)::BIGINT AS rows,
    quantile_cont(price::DOUBLE, 0.5) AS median_price FROM car_train WHERE {c} IS NOT NULL GROUP BY {c})"""
    for c in presets.CATEGORY_COLUMNS])


HISTOGRAM_COLUMNS = ["price", "power", "kilometer"]


def column_histograms(spark: SparkSession, root: str) -> DataFrame:
    """100-bin equal-width histograms of price, power and kilometer."""
    return profile.histogram(spark, common.train(spark, root), HISTOGRAM_COLUMNS, 100)


def _histogram_sql(c: str) -> str:
    return f"""(WITH r AS (SELECT min({c})::DOUBLE AS lo, max({c})::DOUBLE AS hi,
        (max({c})::DOUBLE - min({c})::DOUBLE) / 100 AS w FROM car_train WHERE {c} IS NOT NULL),
    b AS (SELECT floor(({c}::DOUBLE - r.lo) / r.w)::INTEGER AS b0, {c}::DOUBLE AS x, r.lo, r.w
          FROM car_train, r WHERE {c} IS NOT NULL AND r.hi > r.lo),
    b2 AS (SELECT least(greatest(CASE WHEN x < lo + b0 * w THEN b0 - 1
                     WHEN x >= lo + (b0 + 1) * w THEN b0 + 1 ELSE b0 END, 0), 99) AS bin FROM b),
    c AS (SELECT bin, count(*) AS n FROM b2 GROUP BY bin),
    g AS (SELECT range::INTEGER AS bin FROM range(100))
    SELECT '{c}' AS "column", g.bin, r.lo + g.bin * r.w AS lo, r.lo + (g.bin + 1) * r.w AS hi,
        coalesce(c.n, 0)::BIGINT AS count
    FROM g CROSS JOIN r LEFT JOIN c ON g.bin = c.bin WHERE r.hi > r.lo
    UNION ALL
    SELECT '{c}', 0, r.lo, r.hi, (SELECT count({c}) FROM car_train)::BIGINT FROM r WHERE r.hi = r.lo)"""


COLUMN_HISTOGRAMS_SQL = union_all([f"SELECT * FROM {_histogram_sql(c)}" for c in HISTOGRAM_COLUMNS])


def box_plot_stats(spark: SparkSession, root: str) -> DataFrame:
    """Quartiles, fences, whiskers and outlier counts of price, power and kilometer."""
    return profile.box_stats(common.train(spark, root), HISTOGRAM_COLUMNS)


BOX_PLOT_STATS_SQL = union_all([
    f"""SELECT * FROM (WITH q AS (SELECT quantile_cont({c}::DOUBLE, 0.25) AS q1,
        quantile_cont({c}::DOUBLE, 0.5) AS med, quantile_cont({c}::DOUBLE, 0.75) AS q3 FROM car_train),
    f AS (SELECT q1, med, q3, q1 - 1.5 * (q3 - q1) AS lo_f, q3 + 1.5 * (q3 - q1) AS hi_f FROM q)
    SELECT '{c}' AS "column", q1, med AS median, q3, lo_f AS lo_fence, hi_f AS hi_fence,
        min({c}::DOUBLE) FILTER (WHERE {c} >= lo_f) AS whisker_lo,
        max({c}::DOUBLE) FILTER (WHERE {c} <= hi_f) AS whisker_hi,
        count(*) FILTER (WHERE {c} < lo_f OR {c} > hi_f)::BIGINT AS outliers
    FROM car_train, f GROUP BY q1, med, q3, lo_f, hi_f)""" for c in HISTOGRAM_COLUMNS])


def price_qq_table(spark: SparkSession, root: str) -> DataFrame:
    """Normal Q-Q table of log1p price on a 100-point grid with its fitted line."""
    df = common.train(spark, root).where(F.col("price") > -1)
    return profile.qq_table(spark, df, F.log1p(F.col("price").cast("double")), 100)


_QQ_GRID = profile.qq_grid(100)
_QQ_VALUES = ", ".join(f"({i}, {p!r}, {z!r})" for i, p, z in _QQ_GRID)
_QQ_PROBS = ", ".join(repr(p) for _, p, _ in _QQ_GRID)
PRICE_QQ_TABLE_SQL = f"""WITH g(i, prob, normal_q) AS (VALUES {_QQ_VALUES}),
q AS (SELECT quantile_cont(ln(1 + price::DOUBLE), [{_QQ_PROBS}]) AS qs FROM car_train WHERE price > -1),
t AS (SELECT g.i::INTEGER AS i, g.prob::DOUBLE AS prob, g.normal_q::DOUBLE AS normal_q,
    q.qs[g.i] AS data_q FROM g, q)
SELECT i, prob, normal_q, data_q, regr_slope(data_q, normal_q) OVER () AS slope,
    regr_intercept(data_q, normal_q) OVER () AS intercept FROM t"""


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Pearson r between every pair of the main numeric columns."""
    return profile.correlation_matrix(common.train(spark, root), presets.PROFILE_COLUMNS)


def _pearson_sql(a: str, b: str) -> str:
    return f"""CASE WHEN regr_count({a}, {b}) >= 2 AND regr_sxx({a}, {b}) > 0 AND regr_syy({a}, {b}) > 0
    THEN greatest(-1.0, least(1.0, regr_sxy({a}, {b}) / sqrt(regr_sxx({a}, {b}) * regr_syy({a}, {b})))) END"""


CORRELATION_MATRIX_SQL = union_all([
    f"""SELECT '{a}' AS col_a, '{b}' AS col_b, regr_count({a}::DOUBLE, {b}::DOUBLE)::BIGINT AS rows,
    {_pearson_sql(f'{a}::DOUBLE', f'{b}::DOUBLE')} AS r FROM car_train"""
    for i, a in enumerate(presets.PROFILE_COLUMNS) for b in presets.PROFILE_COLUMNS[i + 1:]])


def price_correlation_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Numeric columns ranked by signed Pearson r with price."""
    df = common.train(spark, root)
    return profile.target_correlation(df, profile.numeric_columns(df, ["SaleID", "price"]), "price")


PRICE_CORRELATION_RANKING_SQL = f"""SELECT "column", r,
    (row_number() OVER (ORDER BY r DESC NULLS LAST, "column"))::INTEGER AS rank FROM ({union_all([
    f'''SELECT '{c}' AS "column", {_pearson_sql(f'{c}::DOUBLE', 'price::DOUBLE')} AS r FROM car_train'''
    for c in TRAIN_NUMERIC if c != "price"])})"""


def boxcox_lambda_fit(spark: SparkSession, root: str) -> DataFrame:
    """Box-Cox exponent of positive prices by maximum profile likelihood."""
    fit = profile.fit_boxcox(common.train(spark, root), "price")
    return spark.createDataFrame([(fit["lam"], fit["loglik"], fit["n"])],
                                 "lam double, loglik double, n bigint")


def price_normality_test(spark: SparkSession, root: str) -> DataFrame:
    """Jarque-Bera test of price from population skewness and kurtosis."""
    return profile.normality_test(common.train(spark, root), "price")


PRICE_NORMALITY_TEST_SQL = """WITH m AS (SELECT count(price) AS n, avg(price::DOUBLE) AS mu FROM car_train),
c AS (SELECT m.n, avg(power(price - m.mu, 2)) AS m2, avg(power(price - m.mu, 3)) AS m3,
    avg(power(price - m.mu, 4)) AS m4 FROM car_train, m WHERE price IS NOT NULL GROUP BY m.n),
g AS (SELECT n, m2, CASE WHEN m2 > 0 THEN m3 / power(m2, 1.5) END AS g1,
    CASE WHEN m2 > 0 THEN m4 / (m2 * m2) - 3 END AS g2 FROM c)
SELECT n::BIGINT AS n, g1, g2, n / 6.0 * (g1 * g1 + g2 * g2 / 4) AS jb,
    exp(-(n / 6.0 * (g1 * g1 + g2 * g2 / 4)) / 2) AS p_value FROM g"""


def price_transform_study_job(spark: SparkSession, root: str) -> DataFrame:
    """Shape of price under candidate transforms, ranked by absolute skewness.

    One aggregate computes the moments of every transform; the Box-Cox
    exponent comes from its own likelihood search over positive prices.
    """
    df = common.train(spark, root).select(F.col("price").cast("double").alias("p"))
    lam = profile.fit_boxcox(df, "p")["lam"]
    transforms = {
        "raw": F.col("p"), "log1p": X.log1p_safe("p"), "log1p_div100": X.log1p_div100("p"),
        "sqrt": X.sqrt_safe("p"), "fourth_root": X.fourth_root("p"),
        "boxcox": X.boxcox("p", lam) if lam is not None else F.lit(None).cast("double"),
    }
    aggs = []
    for name, expr in transforms.items():
        aggs += stats.moment_aggs(expr, f"{name}__")
    wide = df.agg(*aggs)
    rows = [F.struct(F.lit(name).alias("transform"), F.col(f"{name}__n").alias("n"),
                     F.col(f"{name}__m2").alias("m2"), F.col(f"{name}__g1").alias("g1"),
                     F.col(f"{name}__g2").alias("g2"),
                     F.lit(lam if name == "boxcox" else None).cast("double").alias("lam"))
            for name in transforms]
    long = wide.select(F.inline(F.array(*rows)))
    ok = F.col("m2") > 0
    out = long.select(
        "transform", F.col("n").cast("bigint").alias("n"),
        stats.corrected_skewness(F.col("n"), F.col("g1"), F.col("m2")).alias("skewness"),
        stats.corrected_kurtosis(F.col("n"), F.col("g2"), F.col("m2")).alias("kurtosis"),
        F.when(ok, F.col("n") / 6.0 * (F.col("g1") ** 2 + F.col("g2") ** 2 / 4.0)).alias("jb"),
        "lam")
    from pyspark.sql import Window
    w = Window.orderBy(F.asc_nulls_last(F.abs("skewness")), "transform")
    return out.withColumn("rank", F.row_number().over(w))


AUDIT_COLUMNS = ["power", "kilometer", "model", "notRepairedDamage"]


def _audit_profile(df: DataFrame, split: str, stage: str) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for c in AUDIT_COLUMNS:
        x = F.col(c).cast("double")
        aggs += [F.count_if(x.isNull()).alias(f"{c}__nulls"), F.avg(x).alias(f"{c}__mean"),
                 F.stddev_samp(x).alias(f"{c}__std"), F.min(x).alias(f"{c}__min"),
                 F.median(x).alias(f"{c}__median"), F.max(x).alias(f"{c}__max"),
                 F.count_if(x == 0).alias(f"{c}__zeros")]
    fields = ["nulls", "mean", "std", "min", "median", "max", "zeros"]
    return (df.agg(*aggs)
            .select(F.lit(split).alias("split"), F.lit(stage).alias("stage"),
                    F.col("__rows").alias("rows"),
                    F.inline(F.array(*[F.struct(F.lit(c).alias("column"),
                                                *[F.col(f"{c}__{f}").alias(f) for f in fields])
                                       for c in AUDIT_COLUMNS]))))


def cleaning_audit_job(spark: SparkSession, root: str) -> DataFrame:
    """Profile power, kilometer, model and damage before and after cleaning, per split."""
    parts = []
    for split, df in (("train", common.train(spark, root)), ("test", common.test(spark, root))):
        raw = df.select("power", "kilometer", "model",
                        X.coerce_numeric("notRepairedDamage").alias("notRepairedDamage"))
        cleaned = clean.clean_power(raw, "power").withColumn("model", X.sentinel_to_null("model", 0))
        parts += [_audit_profile(raw, split, "raw"), _audit_profile(cleaned, split, "clean")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("split", "stage", "column", "rows", "nulls", "mean", "std", "min",
                      "median", "max", "zeros")
