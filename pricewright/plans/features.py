"""Cleaning and feature jobs: the per-listing columns the models learn from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricewright import functions as X
from pricewright import presets
from pricewright.operators import clean
from pricewright.plans import common
from pricewright.plans import sqlparts as S
from pricewright.plans.common import union_all


def damage_flag_coerce(spark: SparkSession, root: str) -> DataFrame:
    """The text damage flag as a number for every training and test listing."""
    parts = [common.train(spark, root), common.test(spark, root)]
    return (parts[0].select("SaleID", "notRepairedDamage")
            .unionByName(parts[1].select("SaleID", "notRepairedDamage"))
            .select("SaleID", X.coerce_numeric("notRepairedDamage").alias("damage")))


DAMAGE_FLAG_COERCE_SQL = union_all([
    f"SELECT SaleID, {S.damage()} AS damage FROM {t}" for t in ("car_train", "car_test")])


def power_clean(spark: SparkSession, root: str) -> DataFrame:
    """Power with 0 unknown, capped at 600 and unknowns filled with the median."""
    return clean.clean_power(common.train(spark, root).select("SaleID", "power"))


POWER_CLEAN_SQL = f"SELECT SaleID, {S.clean_power('car_train')} AS power FROM car_train"


def categorical_mode_fill(spark: SparkSession, root: str) -> DataFrame:
    """Fuel type, body type and gearbox with nulls filled by the column mode."""
    df = common.train(spark, root).select("SaleID", *presets.CATEGORY_FILL_COLUMNS)
    return clean.impute_mode(df, presets.CATEGORY_FILL_COLUMNS)


CATEGORICAL_MODE_FILL_SQL = ("SELECT SaleID, " + ", ".join(
    f"coalesce({c}, {S.mode('car_train', c)}) AS {c}" for c in presets.CATEGORY_FILL_COLUMNS)
    + " FROM car_train")


def price_positive_listings(spark: SparkSession, root: str) -> DataFrame:
    """Listings with positive price and power at most 600."""
    return (common.train(spark, root).where((F.col("price") > 0) & (F.col("power") <= 600))
            .select("SaleID", "price", "power"))


PRICE_POSITIVE_LISTINGS_SQL = "SELECT SaleID, price, power FROM car_train WHERE price > 0 AND power <= 600"


def price_quantile_trim(spark: SparkSession, root: str) -> DataFrame:
    """Listings at or below the 95th percentile of price, with the cut."""
    df = common.train(spark, root)
    cut = df.agg(F.percentile(F.col("price").cast("double"), 0.95)).first()[0]
    return (df.where(F.col("price") <= F.lit(cut))
            .select("SaleID", "price", F.lit(cut).cast("double").alias("cut")))


PRICE_QUANTILE_TRIM_SQL = """WITH c AS (SELECT quantile_cont(price::DOUBLE, 0.95) AS cut FROM car_train)
SELECT SaleID, price, cut FROM car_train, c WHERE price <= cut"""


def preprocess_listings(spark: SparkSession, root: str) -> DataFrame:
    """Training and test listings through the cross-validation recipe, tagged by split.

    Each table is filled from its own medians and modes, as the recipe does.
    """
    tr = clean.preprocess(common.train(spark, root), "cv").withColumn("split", F.lit("train"))
    te = clean.preprocess(common.test(spark, root), "cv").withColumn("split", F.lit("test"))
    return tr.unionByName(te, allowMissingColumns=True)


def registration_date_features(spark: SparkSession, root: str) -> DataFrame:
    """Year and month parts, age in days and whole years from the two dates."""
    days = X.age_days("regDate", "creatDate")
    return common.train(spark, root).select(
        "SaleID", X.date_year("regDate").alias("reg_year"), X.date_month("regDate").alias("reg_month"),
        X.date_year("creatDate").alias("creat_year"), X.date_month("creatDate").alias("creat_month"),
        days.alias("car_age_days"), X.age_years(days).alias("car_age_year"))


REGISTRATION_DATE_FEATURES_SQL = f"""SELECT SaleID, {S.year('regDate')} AS reg_year,
    {S.month('regDate')} AS reg_month, {S.year('creatDate')} AS creat_year,
    {S.month('creatDate')} AS creat_month, {S.age_days()} AS car_age_days,
    {S.age_year()} AS car_age_year FROM car_train"""


def usage_ratio_features(spark: SparkSession, root: str) -> DataFrame:
    """Kilometres per year, power per year of age and damage times age."""
    df = clean.clean_power(common.train(spark, root))
    days = X.age_days("regDate", "creatDate")
    years = X.age_years(days)
    return df.select(
        "SaleID",
        X.safe_ratio("kilometer", days / F.lit(365.0)).alias("km_per_year"),
        X.safe_ratio("power", years).alias("power_age_ratio"),
        (X.coerce_numeric("notRepairedDamage") * years).alias("dmg_x_age"))


USAGE_RATIO_FEATURES_SQL = f"""SELECT SaleID,
    CASE WHEN {S.age_days()} <> 0 THEN kilometer / ({S.age_days()} / 365.0) END AS km_per_year,
    CASE WHEN {S.age_year()} <> 0 THEN {S.clean_power('car_train')} / {S.age_year()} END AS power_age_ratio,
    {S.damage()} * {S.age_year()} AS dmg_x_age FROM car_train"""


def named_cross_features(spark: SparkSession, root: str) -> DataFrame:
    """The four named sums and products of measures."""
    return common.train(spark, root).select(
        "SaleID", *[X.named_cross(a, op, b).alias(n) for n, a, op, b in presets.NAMED_CROSSES])


NAMED_CROSS_FEATURES_SQL = "SELECT SaleID, " + ", ".join(
    f"{a} {op} {b} AS {n}" for n, a, op, b in presets.NAMED_CROSSES) + " FROM car_train"


def cross_pairs(cols=presets.MEASURES):
    """(name, expression) for the product and sum of every unordered pair."""
    out = []
    for i, a in enumerate(cols):
        for b in cols[i + 1:]:
            out.append((f"{a}_x_{b}", F.col(a) * F.col(b)))
            out.append((f"{a}_plus_{b}", F.col(a) + F.col(b)))
    return out


def pairwise_cross_features(spark: SparkSession, root: str) -> DataFrame:
    """All 210 pairwise products and sums of the measures, one row per listing and cross."""
    df = common.train(spark, root)
    return df.select("SaleID", F.inline(F.array(*[
        F.struct(F.lit(n).alias("feature"), e.alias("value")) for n, e in cross_pairs()])))


PAIRWISE_CROSS_FEATURES_SQL = union_all([
    f"SELECT SaleID, '{a}_{k}_{b}' AS feature, {a} {op} {b} AS value FROM car_train"
    for i, a in enumerate(presets.MEASURES) for b in presets.MEASURES[i + 1:]
    for k, op in (("x", "*"), ("plus", "+"))])


def measure_row_std(spark: SparkSession, root: str) -> DataFrame:
    """Sample standard deviation of the 15 measures within each listing."""
    return common.train(spark, root).select("SaleID", X.row_std(presets.MEASURES).alias("v_row_std"))


MEASURE_ROW_STD_SQL = f"""SELECT SaleID, CASE WHEN len(list_filter(l, lambda x: x IS NOT NULL)) >= 2
    THEN list_stddev_samp(l) END AS v_row_std FROM (SELECT SaleID, [{', '.join(presets.MEASURES)}] AS l FROM car_train)"""


def _bucket_sql(x: str, edges, labels, right_closed: bool, null_label: str | None) -> str:
    op = "<=" if right_closed else "<"
    parts = [f"WHEN {x} IS NULL THEN '{null_label if null_label is not None else labels[-1]}'"]
    parts += [f"WHEN {x} {op} {e} THEN '{lab}'" for e, lab in zip(edges, labels)]
    return f"(CASE {' '.join(parts)} ELSE '{labels[-1]}' END)"


def power_buckets(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned power with its named power class."""
    df = clean.clean_power(common.train(spark, root))
    return df.select("SaleID", "power", X.bucket_power("power").alias("power_bucket"))


POWER_BUCKETS_SQL = f"""SELECT SaleID, p AS power,
    {_bucket_sql('p', presets.POWER_EDGES, presets.POWER_LABELS, True, None)} AS power_bucket
    FROM (SELECT SaleID, {S.clean_power('car_train')} AS p FROM car_train)"""


def kilometer_buckets(spark: SparkSession, root: str) -> DataFrame:
    """Named mileage class of each listing."""
    return common.train(spark, root).select(
        "SaleID", X.bucket_kilometer("kilometer").alias("kilometer_bucket"))


KILOMETER_BUCKETS_SQL = f"""SELECT SaleID,
    {_bucket_sql('kilometer', presets.KILOMETER_EDGES, presets.KILOMETER_LABELS, False, None)} AS kilometer_bucket
    FROM car_train"""


def age_buckets(spark: SparkSession, root: str) -> DataFrame:
    """Whole-year car age with its named age class."""
    years = X.age_years(X.age_days("regDate", "creatDate"))
    return common.train(spark, root).select("SaleID", years.alias("car_age_year"),
                                            X.bucket_age(years).alias("age_bucket"))


AGE_BUCKETS_SQL = f"""SELECT SaleID, a AS car_age_year,
    {_bucket_sql('a', presets.AGE_EDGES, presets.AGE_LABELS, True, presets.AGE_UNKNOWN)} AS age_bucket
    FROM (SELECT SaleID, {S.age_year()} AS a FROM car_train)"""


def usage_buckets(spark: SparkSession, root: str) -> DataFrame:
    """Yearly mileage with its named usage class."""
    kmy = X.safe_ratio("kilometer", X.age_days("regDate", "creatDate") / F.lit(365.0))
    return common.train(spark, root).select("SaleID", kmy.alias("km_per_year"),
                                            X.bucket_usage(kmy).alias("usage_bucket"))


USAGE_BUCKETS_SQL = f"""SELECT SaleID, k AS km_per_year,
    {_bucket_sql('k', presets.USAGE_EDGES, presets.USAGE_LABELS, False, presets.USAGE_UNKNOWN)} AS usage_bucket
    FROM (SELECT SaleID, CASE WHEN {S.age_days()} <> 0 THEN kilometer / ({S.age_days()} / 365.0) END AS k
    FROM car_train)"""


def target_transforms(spark: SparkSession, root: str) -> DataFrame:
    """Candidate price transforms, each with an exact inverse."""
    return common.train(spark, root).select(
        "SaleID", X.log1p_safe("price").alias("log1p"), X.log1p_div100("price").alias("log1p_div100"),
        X.sqrt_safe("price").alias("sqrt"), X.fourth_root("price").alias("fourth_root"))


TARGET_TRANSFORMS_SQL = """SELECT SaleID, CASE WHEN price > -1 THEN ln(1 + price::DOUBLE) END AS log1p,
    CASE WHEN price > -100 THEN ln(1 + price / 100.0) END AS log1p_div100,
    CASE WHEN price >= 0 THEN sqrt(price::DOUBLE) END AS sqrt,
    CASE WHEN price >= 0 THEN pow(price::DOUBLE, 0.25) END AS fourth_root FROM car_train"""


def train_test_union(spark: SparkSession, root: str) -> DataFrame:
    """Training and test listings stacked by column name, tagged by split."""
    tr = common.train(spark, root).withColumn("split", F.lit("train"))
    te = common.test(spark, root).withColumn("split", F.lit("test"))
    return (tr.unionByName(te, allowMissingColumns=True)
            .select("SaleID", "split", "brand", "price"))


TRAIN_TEST_UNION_SQL = """SELECT SaleID, 'train' AS split, brand, price FROM car_train
UNION ALL SELECT SaleID, 'test', brand, NULL::BIGINT FROM car_test"""


def category_label_codes(spark: SparkSession, root: str) -> DataFrame:
    """Dense sorted codes of the power and mileage labels over both splits.

    The label dictionary has a fixed, tiny size (six and seven labels), so it
    is built as a small distinct table and broadcast to the lookup.
    """
    parts = []
    for split, df in (("train", common.train(spark, root)), ("test", common.test(spark, root))):
        cp = clean.clean_power(df.select("SaleID", "power", "kilometer"))
        parts.append(cp.select("SaleID", F.lit(split).alias("split"),
                               X.bucket_power("power").alias("pl"), X.bucket_kilometer("kilometer").alias("kl")))
    both = parts[0].unionByName(parts[1])
    out = both
    for label, code in (("pl", "power_code"), ("kl", "kilometer_code")):
        dictionary = (both.select(label).where(F.col(label).isNotNull()).distinct()
                      .withColumn(code, (F.row_number().over(Window.orderBy(label)) - 1).cast("int")))
        out = out.join(F.broadcast(dictionary), label, "left")
    return out.select("SaleID", "split", "power_code", "kilometer_code")


def _labels_sql(table: str) -> str:
    return (f"SELECT SaleID, '{'train' if table == 'car_train' else 'test'}' AS split, "
            f"{_bucket_sql(S.clean_power(table), presets.POWER_EDGES, presets.POWER_LABELS, True, None)} AS pl, "
            f"{_bucket_sql('kilometer', presets.KILOMETER_EDGES, presets.KILOMETER_LABELS, False, None)} AS kl "
            f"FROM {table}")


CATEGORY_LABEL_CODES_SQL = f"""WITH b AS ({_labels_sql('car_train')} UNION ALL {_labels_sql('car_test')}),
p AS (SELECT pl, (row_number() OVER (ORDER BY pl) - 1)::INTEGER AS power_code FROM (SELECT DISTINCT pl FROM b WHERE pl IS NOT NULL)),
k AS (SELECT kl, (row_number() OVER (ORDER BY kl) - 1)::INTEGER AS kilometer_code FROM (SELECT DISTINCT kl FROM b WHERE kl IS NOT NULL))
SELECT SaleID, split, power_code, kilometer_code FROM b LEFT JOIN p USING (pl) LEFT JOIN k USING (kl)"""


STANDARDIZE_COLUMNS = ["kilometer", *presets.MEASURES]


def standardize_measures(spark: SparkSession, root: str) -> DataFrame:
    """Test measures standardised with training means and population deviations."""
    from pricewright.operators.scaling import fit_standardizer, standardize_long
    scaler = fit_standardizer(common.train(spark, root), STANDARDIZE_COLUMNS)
    return standardize_long(common.test(spark, root), scaler, "SaleID")


STANDARDIZE_MEASURES_SQL = union_all([
    f"""SELECT SaleID, '{c}' AS "column", coalesce((t.{c} - s.mu) / s.sd, 0.0) AS value FROM car_test t,
    (SELECT avg({c}) AS mu, CASE WHEN stddev_pop({c}) = 0 OR stddev_pop({c}) IS NULL THEN 1.0 ELSE stddev_pop({c}) END AS sd
     FROM car_train) s""" for c in STANDARDIZE_COLUMNS])


def top_priced_per_brand(spark: SparkSession, root: str) -> DataFrame:
    """The three most expensive listings of each brand."""
    df = common.train(spark, root).where(F.col("brand").isNotNull() & F.col("price").isNotNull())
    w = Window.partitionBy("brand").orderBy(F.desc("price"), "SaleID")
    return (df.select("brand", "SaleID", "price").withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= 3).select("brand", F.col("rank").cast("int"), "SaleID", "price"))


TOP_PRICED_PER_BRAND_SQL = """SELECT brand, rank, SaleID, price FROM (
    SELECT brand, SaleID, price, (row_number() OVER (PARTITION BY brand ORDER BY price DESC, SaleID))::INTEGER AS rank
    FROM car_train WHERE brand IS NOT NULL AND price IS NOT NULL) WHERE rank <= 3"""
