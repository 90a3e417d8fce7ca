"""Group statistics and target-encoding jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricewright import functions as X
from pricewright.operators import clean, encode, groups, splits
from pricewright.plans import common
from pricewright.plans import sqlparts as S
from pricewright.plans.common import union_all


def _clean_keys(df: DataFrame) -> DataFrame:
    """Power cleaned with the table's median, model 0 as null, whole-year age."""
    return (clean.clean_power(df)
            .withColumns({"model": X.sentinel_to_null("model", 0),
                          "car_age_year": X.age_years(X.age_days("regDate", "creatDate")),
                          "damage": X.coerce_numeric("notRepairedDamage")}))


def brand_price_stats(spark: SparkSession, root: str) -> DataFrame:
    """Price mean, median, std, min, max and count per brand."""
    df = common.train(spark, root).where(F.col("price").isNotNull())
    out = groups.drop_null_keys(df, ["brand"]).groupBy("brand").agg(
        F.avg(F.col("price").cast("double")).alias("brand_price_mean"),
        F.median(F.col("price").cast("double")).alias("brand_price_median"),
        F.stddev_samp(F.col("price").cast("double")).alias("brand_price_std"),
        F.min("price").alias("brand_price_min"), F.max("price").alias("brand_price_max"),
        F.count("price").alias("brand_price_count"))
    return out


BRAND_PRICE_STATS_SQL = """SELECT brand, avg(price::DOUBLE) AS brand_price_mean,
    quantile_cont(price::DOUBLE, 0.5) AS brand_price_median, stddev_samp(price::DOUBLE) AS brand_price_std,
    min(price) AS brand_price_min, max(price) AS brand_price_max, count(price)::BIGINT AS brand_price_count
    FROM car_train WHERE brand IS NOT NULL AND price IS NOT NULL GROUP BY brand"""


def _three_stats_sql(cols: list[str], prefix: str) -> str:
    return ", ".join(f"avg({c}::DOUBLE) AS {prefix}{c}_mean, quantile_cont({c}::DOUBLE, 0.5) AS {prefix}{c}_median, "
                     f"stddev_samp({c}::DOUBLE) AS {prefix}{c}_std" for c in cols)


_KEYED_TRAIN_SQL = f"""(SELECT brand, {S.model()} AS model, {S.age_year()} AS car_age_year, price,
    {S.clean_power('car_train')} AS power, kilometer, {S.damage()} AS damage FROM car_train)"""


def brand_model_group_stats(spark: SparkSession, root: str) -> DataFrame:
    """Price, power and kilometer statistics per (brand, model)."""
    df = _clean_keys(common.train(spark, root))
    return groups.group_stats_multi(df, ["brand", "model"], ["price", "power", "kilometer"], "")


BRAND_MODEL_GROUP_STATS_SQL = f"""SELECT brand, model, {_three_stats_sql(['price', 'power', 'kilometer'], '')}
    FROM {_KEYED_TRAIN_SQL} WHERE brand IS NOT NULL AND model IS NOT NULL GROUP BY brand, model"""


def brand_age_group_stats(spark: SparkSession, root: str) -> DataFrame:
    """Price, power and kilometer statistics per (brand, whole-year age)."""
    df = _clean_keys(common.train(spark, root))
    return groups.group_stats_multi(df, ["brand", "car_age_year"], ["price", "power", "kilometer"], "brand_age_")


BRAND_AGE_GROUP_STATS_SQL = f"""SELECT brand, car_age_year, {_three_stats_sql(['price', 'power', 'kilometer'], 'brand_age_')}
    FROM {_KEYED_TRAIN_SQL} WHERE brand IS NOT NULL AND car_age_year IS NOT NULL GROUP BY brand, car_age_year"""


def brand_damage_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of known-damage listings with unrepaired damage, per brand."""
    df = common.train(spark, root).withColumn("damage", X.coerce_numeric("notRepairedDamage"))
    return (groups.drop_null_keys(df, ["brand"]).groupBy("brand")
            .agg(F.avg("damage").alias("brand_dmg_rate"), F.count("damage").alias("known"),
                 F.count(F.lit(1)).alias("rows")))


BRAND_DAMAGE_RATE_SQL = f"""SELECT brand, avg(d) AS brand_dmg_rate, count(d)::BIGINT AS known, count(*)::BIGINT AS rows
    FROM (SELECT brand, {S.damage()} AS d FROM car_train) WHERE brand IS NOT NULL GROUP BY brand"""


# The group-encoding specs of the single-model recipe: keys, prefix, statistics.
GROUP_ENCODE_SPECS = [
    (["brand"], "brand_price", ["mean", "median", "std"]),
    (["model"], "model_price", ["mean", "median", "std"]),
    (["bodyType"], "body_price", ["mean", "median"]),
    (["brand", "gearbox"], "brand_gear_price", ["mean"]),
]


def _encoding_input(df: DataFrame) -> DataFrame:
    filled = clean.impute_mode(df, ["bodyType", "gearbox"])
    return filled.withColumns({"model": X.sentinel_to_null("model", 0),
                               "damage": X.coerce_numeric("notRepairedDamage")})


def group_encode_listings(spark: SparkSession, root: str) -> DataFrame:
    """Group price statistics from training listings attached to every test listing."""
    tr = _encoding_input(common.train(spark, root))
    te = _encoding_input(common.test(spark, root))
    out = encode.group_encode(tr, te, GROUP_ENCODE_SPECS)
    rate = (groups.drop_null_keys(tr.where(F.col("price").isNotNull()), ["brand"])
            .groupBy("brand").agg(F.avg("damage").alias("brand_dmg_rate")))
    out = out.join(rate, "brand", "left")
    return out.select("SaleID", "brand_price_mean", "brand_price_median", "brand_price_std",
                      "brand_dmg_rate", "model_price_mean", "model_price_median", "model_price_std",
                      "body_price_mean", "body_price_median", "brand_gear_price_mean")


def _encode_input_sql(t: str) -> str:
    return (f"(SELECT SaleID, brand, {S.model()} AS model, coalesce(bodyType, {S.mode(t, 'bodyType')}) AS bodyType, "
            f"coalesce(gearbox, {S.mode(t, 'gearbox')}) AS gearbox, {S.damage()} AS damage"
            f"{', price' if t == 'car_train' else ''} FROM {t})")


GROUP_ENCODE_LISTINGS_SQL = f"""WITH tr AS (SELECT * FROM {_encode_input_sql('car_train')} WHERE price IS NOT NULL),
te AS {_encode_input_sql('car_test')},
b AS (SELECT brand, avg(price::DOUBLE) AS brand_price_mean, quantile_cont(price::DOUBLE, 0.5) AS brand_price_median,
    stddev_samp(price::DOUBLE) AS brand_price_std, avg(damage) AS brand_dmg_rate FROM tr WHERE brand IS NOT NULL GROUP BY brand),
m AS (SELECT model, avg(price::DOUBLE) AS model_price_mean, quantile_cont(price::DOUBLE, 0.5) AS model_price_median,
    stddev_samp(price::DOUBLE) AS model_price_std FROM tr WHERE model IS NOT NULL GROUP BY model),
bt AS (SELECT bodyType, avg(price::DOUBLE) AS body_price_mean, quantile_cont(price::DOUBLE, 0.5) AS body_price_median
    FROM tr WHERE bodyType IS NOT NULL GROUP BY bodyType),
bg AS (SELECT brand, gearbox, avg(price::DOUBLE) AS brand_gear_price_mean FROM tr
    WHERE brand IS NOT NULL AND gearbox IS NOT NULL GROUP BY brand, gearbox)
SELECT te.SaleID, brand_price_mean, brand_price_median, brand_price_std, brand_dmg_rate,
    model_price_mean, model_price_median, model_price_std, body_price_mean, body_price_median, brand_gear_price_mean
FROM te LEFT JOIN b ON te.brand = b.brand LEFT JOIN m ON te.model = m.model
LEFT JOIN bt ON te.bodyType = bt.bodyType LEFT JOIN bg ON te.brand = bg.brand AND te.gearbox = bg.gearbox"""


def listing_folds(spark: SparkSession, root: str) -> DataFrame:
    """Each training listing's fold as recorded on its out-of-fold prediction rows."""
    return (common.predictions(spark, root).where(F.col("split") == "oof")
            .groupBy("SaleID").agg(F.min("fold").alias("fold")))


def fold_group_encoding(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Brand price statistics per fold, fitted on the other folds."""
    folds = listing_folds(spark, root)
    tr = common.train(spark, root).select("SaleID", "brand", "price").join(folds, "SaleID")
    stats = encode.fold_stats(tr, ["brand"], "price", "brand_price", ["mean", "median", "std"],
                              fold="fold", k=k, held_out="fold")
    train_rows = tr.select("SaleID", F.lit("train").alias("split"), "fold", "brand")
    test_rows = (common.test(spark, root).select("SaleID", "brand")
                 .select("SaleID", F.lit("test").alias("split"),
                         F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias("fold"), "brand"))
    rows = train_rows.unionByName(test_rows)
    return (rows.join(stats, ["fold", "brand"], "left")
            .select("SaleID", "split", F.col("fold").cast("int"), "brand_price_mean",
                    "brand_price_median", "brand_price_std"))


FOLD_GROUP_ENCODING_SQL = """WITH f AS (SELECT SaleID, min(fold) AS fold FROM member_predictions WHERE split = 'oof' GROUP BY SaleID),
tr AS (SELECT t.SaleID, t.brand, t.price, f.fold FROM car_train t JOIN f USING (SaleID)),
s AS (SELECT h.fold, tr.brand, avg(price::DOUBLE) AS brand_price_mean, quantile_cont(price::DOUBLE, 0.5) AS brand_price_median,
    stddev_samp(price::DOUBLE) AS brand_price_std
    FROM tr, (SELECT range::INTEGER AS fold FROM range(5)) h
    WHERE tr.fold <> h.fold AND tr.price IS NOT NULL AND tr.brand IS NOT NULL GROUP BY h.fold, tr.brand),
r AS (SELECT SaleID, 'train' AS split, fold, brand FROM tr
    UNION ALL SELECT SaleID, 'test', range::INTEGER, brand FROM car_test, range(5))
SELECT r.SaleID, r.split, r.fold::INTEGER AS fold, brand_price_mean, brand_price_median, brand_price_std
FROM r LEFT JOIN s ON r.fold = s.fold AND r.brand = s.brand"""


def smoothed_target_stats(spark: SparkSession, root: str) -> DataFrame:
    """Smoothed model price encoding of every test listing."""
    tr = common.train(spark, root).withColumn("model", X.sentinel_to_null("model", 0))
    te = common.test(spark, root).withColumn("model", X.sentinel_to_null("model", 0))
    g = encode.global_stats(tr)
    stats = encode.smoothed_stats(tr, ["model"], "model", g)
    out = encode.apply_smoothed(te.select("SaleID", "model"), stats, ["model"], "model", g)
    return out.select("SaleID", "model_mean", "model_median", "model_std", "model_count", "model_log_count")


def _smoothed_sql(prefix: str) -> str:
    return (f"(s.sm + 50 * g.gm) / (s.n + 50) AS {prefix}_mean, s.med AS {prefix}_median, "
            f"CASE WHEN s.n >= 5 THEN s.sd ELSE g.gsd END AS {prefix}_std, s.n::DOUBLE AS {prefix}_count, "
            f"ln(1 + s.n) AS {prefix}_log_count")


SMOOTHED_TARGET_STATS_SQL = f"""WITH g AS (SELECT avg(price::DOUBLE) AS gm, quantile_cont(price::DOUBLE, 0.5) AS gmed,
    stddev_samp(price::DOUBLE) AS gsd FROM car_train WHERE price IS NOT NULL),
t AS (SELECT {S.model()} AS model, price::DOUBLE AS y FROM car_train WHERE price IS NOT NULL),
a AS (SELECT model, sum(y) AS sm, count(y) AS n, quantile_cont(y, 0.5) AS med, stddev_samp(y) AS sd
    FROM t WHERE model IS NOT NULL GROUP BY model),
s AS (SELECT s.model, {_smoothed_sql('model')} FROM a s, g)
SELECT te.SaleID, coalesce(s.model_mean, g.gm) AS model_mean, coalesce(s.model_median, g.gmed) AS model_median,
    coalesce(s.model_std, g.gsd) AS model_std, coalesce(s.model_count, 0.0) AS model_count,
    coalesce(s.model_log_count, 0.0) AS model_log_count
FROM (SELECT SaleID, {S.model()} AS model FROM car_test) te CROSS JOIN g LEFT JOIN s ON te.model = s.model"""


def oof_target_encoding(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Out-of-fold smoothed brand encoding of each training listing."""
    folds = listing_folds(spark, root)
    tr = common.train(spark, root).select("SaleID", "brand", "price").join(folds, "SaleID")
    g = encode.global_stats(tr)
    stats = encode.oof_smoothed_stats(tr, ["brand"], "brand", g, fold="fold", k=k)
    out = encode.apply_smoothed(tr.select("SaleID", "fold", "brand"), stats, ["fold", "brand"], "brand", g)
    return out.select("SaleID", F.col("fold").cast("int"), "brand_mean", "brand_median", "brand_std",
                      "brand_count", "brand_log_count")


OOF_TARGET_ENCODING_SQL = f"""WITH f AS (SELECT SaleID, min(fold) AS fold FROM member_predictions WHERE split = 'oof' GROUP BY SaleID),
tr AS (SELECT t.SaleID, t.brand, t.price, f.fold FROM car_train t JOIN f USING (SaleID)),
g AS (SELECT avg(price::DOUBLE) AS gm, quantile_cont(price::DOUBLE, 0.5) AS gmed, stddev_samp(price::DOUBLE) AS gsd
    FROM tr WHERE price IS NOT NULL),
s AS (SELECT h.fold, tr.brand, sum(price::DOUBLE) AS sm, count(*) AS n, quantile_cont(price::DOUBLE, 0.5) AS med,
    stddev_samp(price::DOUBLE) AS sd FROM tr, (SELECT range::INTEGER AS fold FROM range(5)) h
    WHERE tr.fold <> h.fold AND tr.price IS NOT NULL AND tr.brand IS NOT NULL GROUP BY h.fold, tr.brand)
SELECT tr.SaleID, tr.fold::INTEGER AS fold,
    coalesce((s.sm + 50 * g.gm) / (s.n + 50), g.gm) AS brand_mean, coalesce(s.med, g.gmed) AS brand_median,
    coalesce(CASE WHEN s.n >= 5 THEN s.sd ELSE g.gsd END, g.gsd) AS brand_std,
    coalesce(s.n::DOUBLE, 0.0) AS brand_count, coalesce(ln(1 + s.n), 0.0) AS brand_log_count
FROM tr CROSS JOIN g LEFT JOIN s ON tr.fold = s.fold AND tr.brand = s.brand"""


def context_encode(train: DataFrame, target_df: DataFrame) -> DataFrame:
    """Target-free statistics: brand damage rate, power and kilometer by brand x model and brand x age."""
    rate = groups.drop_null_keys(train, ["brand"]).groupBy("brand").agg(F.avg("damage").alias("brand_dmg_rate"))
    bm = (groups.drop_null_keys(train, ["brand", "model"]).groupBy("brand", "model")
          .agg(F.avg("power").alias("bm_power_mean"), F.avg("kilometer").alias("bm_kilometer_mean")))
    ba = (groups.drop_null_keys(train, ["brand", "car_age_year"]).groupBy("brand", "car_age_year")
          .agg(F.avg("power").alias("ba_power_mean"), F.avg("kilometer").alias("ba_kilometer_mean")))
    return (target_df.join(rate, "brand", "left").join(bm, ["brand", "model"], "left")
            .join(ba, ["brand", "car_age_year"], "left"))


def context_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Target-free group statistics fitted on training listings, for every test listing."""
    tr = _clean_keys(common.train(spark, root))
    te = common.test(spark, root).withColumns({
        "model": X.sentinel_to_null("model", 0),
        "car_age_year": X.age_years(X.age_days("regDate", "creatDate"))})
    out = context_encode(tr, te.select("SaleID", "brand", "model", "car_age_year"))
    return out.select("SaleID", "brand_dmg_rate", "bm_power_mean", "bm_kilometer_mean",
                      "ba_power_mean", "ba_kilometer_mean")


CONTEXT_STATISTICS_SQL = f"""WITH tr AS {_KEYED_TRAIN_SQL},
te AS (SELECT SaleID, brand, {S.model()} AS model, {S.age_year()} AS car_age_year FROM car_test),
r AS (SELECT brand, avg(damage) AS brand_dmg_rate FROM tr WHERE brand IS NOT NULL GROUP BY brand),
bm AS (SELECT brand, model, avg(power) AS bm_power_mean, avg(kilometer) AS bm_kilometer_mean FROM tr
    WHERE brand IS NOT NULL AND model IS NOT NULL GROUP BY brand, model),
ba AS (SELECT brand, car_age_year, avg(power) AS ba_power_mean, avg(kilometer) AS ba_kilometer_mean FROM tr
    WHERE brand IS NOT NULL AND car_age_year IS NOT NULL GROUP BY brand, car_age_year)
SELECT te.SaleID, brand_dmg_rate, bm_power_mean, bm_kilometer_mean, ba_power_mean, ba_kilometer_mean
FROM te LEFT JOIN r ON te.brand = r.brand LEFT JOIN bm ON te.brand = bm.brand AND te.model = bm.model
LEFT JOIN ba ON te.brand = ba.brand AND te.car_age_year = ba.car_age_year"""


# Key sets whose plain (unsmoothed, in-sample) mean encoding is checked for
# target leakage; `name` is the very skewed car-name code.
LEAKAGE_KEY_SETS = [
    ("brand", ["brand"]),
    ("model", ["model"]),
    ("bodyType", ["bodyType"]),
    ("regionCode", ["regionCode"]),
    ("name", ["name"]),
    ("brand_model", ["brand", "model"]),
]


def _group_key(cols) -> F.Column:
    """One text key per key set; null when any key column is null."""
    text = F.concat_ws("|", *[F.col(c).cast("string") for c in cols])
    present = F.lit(True)
    for c in cols:
        present = present & F.col(c).isNotNull()
    return F.when(present, text)


def encoding_leakage_check(spark: SparkSession, root: str, k: int = 5, seed: int = 42,
                           key_sets=LEAKAGE_KEY_SETS) -> DataFrame:
    """How much a plain group-mean price encoding leaks its own target, per key set.

    In-fold: each row is scored with the mean price of its group over all
    training rows, its own row included.  Out-of-fold: with the mean of its
    group over the other folds (price-decile stratified folds).  Null or
    unseen keys take the matching global mean.  ``leak`` is the out-of-fold
    MAE minus the in-fold MAE: large for keys with many small groups, whose
    in-sample mean mostly repeats the row's own price.

    Means combine from per-fold partial sums, so each key set costs one
    aggregation to (key, fold) and no per-fold copies of the rows.
    """
    df = common.train(spark, root).where(F.col("price").isNotNull())
    edges = splits.quantile_edges(df, "price", 10)
    cols = sorted({c for _, ks in key_sets for c in ks})
    binned = df.select("SaleID", "price", *cols, splits.quantile_bin("price", edges).alias("price_bin"))
    folded = splits.stratified_folds(binned, "SaleID", "price_bin", k, seed)
    y = F.col("price").cast("double")
    entries = F.array(*[F.struct(F.lit(name).alias("key_set"), _group_key(ks).alias("key"))
                        for name, ks in key_sets])
    long = folded.select("fold", y.alias("y"), F.explode(entries).alias("e")).select("e.key_set", "e.key", "fold", "y")
    per_fold = (long.where(F.col("key").isNotNull()).groupBy("key_set", "key", "fold")
                .agg(F.sum("y").alias("s"), F.count(F.lit(1)).alias("n")))
    totals = per_fold.groupBy("key_set", "key").agg(F.sum("s").alias("all_s"), F.sum("n").alias("all_n"))
    stats = per_fold.join(totals, ["key_set", "key"]).select(
        "key_set", "key", "fold", (F.col("all_s") / F.col("all_n")).alias("in_mean"),
        F.when(F.col("all_n") > F.col("n"),
               (F.col("all_s") - F.col("s")) / (F.col("all_n") - F.col("n"))).alias("oof_mean"))
    fold_sums = folded.groupBy("fold").agg(F.sum(y).alias("fs"), F.count(F.lit(1)).alias("fn"))
    # One row per fold: the table has k rows whatever the data size, so a
    # window over all of it is cheap.
    every = Window.partitionBy(F.lit(0))
    totals = fold_sums.select("fold", "fs", "fn", F.sum("fs").over(every).alias("ts"), F.sum("fn").over(every).alias("tn"))
    globals_ = F.broadcast(totals.select(
        "fold", (F.col("ts") / F.col("tn")).alias("g_in"),
        F.when(F.col("tn") > F.col("fn"), (F.col("ts") - F.col("fs")) / (F.col("tn") - F.col("fn"))).alias("g_oof")))
    scored = (long.join(stats, ["key_set", "key", "fold"], "left").join(globals_, "fold")
              .select("key_set", "key", "y",
                      F.abs(F.col("y") - F.coalesce("in_mean", "g_in")).alias("in_err"),
                      F.abs(F.col("y") - F.coalesce("oof_mean", "g_oof")).alias("oof_err")))
    out = scored.groupBy("key_set").agg(
        F.count_distinct("key").alias("groups"), F.count(F.lit(1)).alias("rows"),
        F.avg("in_err").alias("in_fold_mae"), F.avg("oof_err").alias("out_of_fold_mae"))
    return out.withColumn("leak", F.col("out_of_fold_mae") - F.col("in_fold_mae"))


def _leakage_sql() -> str:
    from pricewright.plans.sampling import STRATIFIED_FOLD_ASSIGNMENT_SQL
    parts = []
    for name, ks in LEAKAGE_KEY_SETS:
        present = " AND ".join(f"{c} IS NOT NULL" for c in ks)
        text = " || '|' || ".join(f"CAST({c} AS VARCHAR)" for c in ks)
        parts.append(f"SELECT '{name}' AS key_set, CASE WHEN {present} THEN {text} END AS key, fold, "
                     f"price::DOUBLE AS y FROM f")
    return f"""WITH a AS ({STRATIFIED_FOLD_ASSIGNMENT_SQL}),
f AS (SELECT t.*, a.fold FROM car_train t JOIN a USING (SaleID) WHERE t.price IS NOT NULL),
l AS ({union_all(parts)}),
pf AS (SELECT key_set, key, fold, sum(y) AS s, count(*) AS n FROM l WHERE key IS NOT NULL GROUP BY ALL),
st AS (SELECT key_set, key, fold, sum(s) OVER w / sum(n) OVER w AS in_mean,
    CASE WHEN sum(n) OVER w > n THEN (sum(s) OVER w - s) / (sum(n) OVER w - n) END AS oof_mean
    FROM pf WINDOW w AS (PARTITION BY key_set, key)),
g AS (SELECT fold, (SELECT avg(price) FROM f) AS g_in,
    (SELECT avg(price) FROM f f2 WHERE f2.fold <> f1.fold) AS g_oof FROM (SELECT DISTINCT fold FROM f) f1),
sc AS (SELECT l.key_set, l.key, abs(l.y - coalesce(st.in_mean, g.g_in)) AS in_err,
    abs(l.y - coalesce(st.oof_mean, g.g_oof)) AS oof_err
    FROM l LEFT JOIN st USING (key_set, key, fold) JOIN g USING (fold))
SELECT key_set, count(DISTINCT key)::BIGINT AS groups, count(*)::BIGINT AS rows, avg(in_err) AS in_fold_mae,
    avg(oof_err) AS out_of_fold_mae, avg(oof_err) - avg(in_err) AS leak FROM sc GROUP BY key_set"""


ENCODING_LEAKAGE_CHECK_SQL = _leakage_sql()
