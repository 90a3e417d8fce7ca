"""Model-input jobs: the assembled feature matrix and nested target encodings."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright import presets
from pricewright.operators import assemble, clean, encode, splits
from pricewright.plans import common


def prepared_union(spark: SparkSession, root: str, recipe: str = "cv") -> DataFrame:
    """Both listing tables through a recipe (each with its own fills), tagged by split."""
    tr = clean.preprocess(common.train(spark, root), recipe).withColumn("split", F.lit("train"))
    te = clean.preprocess(common.test(spark, root), recipe).withColumn("split", F.lit("test"))
    return tr.unionByName(te, allowMissingColumns=True)


def feature_matrix(df: DataFrame, drop=presets.CV_DROP,
                   categorical=presets.CATEGORICAL_FEATURES) -> tuple[DataFrame, list[str], list[str]]:
    """Code the label columns over all rows and return (coded rows, feature order, categorical)."""
    cats = [c for c in categorical if c in df.columns]
    coded = assemble.apply_codes(df, assemble.label_codes(df, cats))
    features = clean.select_features(coded, drop=[*drop, "split"])
    return coded, features, cats


def feature_matrix_assembly(spark: SparkSession, root: str) -> DataFrame:
    """Ordered model input vector per listing of both tables, categorical slots marked.

    The vector is returned as an array of doubles in feature order; missing
    values stay NaN (learners that reject them fill them first).
    """
    coded, features, cats = feature_matrix(prepared_union(spark, root, "cv"))
    vec = assemble.assemble(coded, features, cats, "features")
    slots = [features.index(c) for c in cats]
    return vec.select("SaleID", "split", vector_to_array("features").alias("features"),
                      F.array(*[F.lit(s) for s in slots]).alias("categorical_slots"))


def nested_target_encoding(spark: SparkSession, root: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Nested out-of-fold smoothed encoding of six key sets, plus target-free context.

    See :func:`nested_encoded_rows`.
    """
    return nested_encoded_rows(spark, root, k, seed)[0]


NESTED_CONTEXT = ["brand_dmg_rate", "bm_power_mean", "bm_kilometer_mean", "ba_power_mean", "ba_kilometer_mean"]


def nested_encoded_rows(spark: SparkSession, root: str, k: int = 5, seed: int = 42):
    """Nested encodings and the preprocessed tables they were built from.

    Outer folds are stratified by price decile.  Inside each outer fold the
    training rows are split again into stratified inner folds; training rows
    are encoded from the other inner folds, and the outer fold's validation
    rows and every test row from the whole outer training set.  Output: one
    row per (outer fold, listing) with its role ('train', 'valid', 'test').
    Returns (encoded rows, statistic column names, preprocessed training
    rows with their outer fold, preprocessed test rows).
    """
    tr = clean.preprocess(common.train(spark, root), "cv")
    te = clean.preprocess(common.test(spark, root), "cv")
    edges = splits.quantile_edges(tr, "price", 10)
    tr = tr.withColumn("price_bin", splits.quantile_bin("price", edges))
    tr = (splits.stratified_folds(tr, "SaleID", "price_bin", k, seed, purpose="outer")
          .withColumnRenamed("fold", "outer_home").cache())
    keys = sorted({c for ks, _, _ in presets.ENCODER_SPECS for c in ks})
    ctx_cols = ["damage", "power", "kilometer"]
    base = tr.select("SaleID", "price", "price_bin", "outer_home", *keys,
                     F.col("notRepairedDamage").alias("damage"), "power", "kilometer")
    outer_train = (base.select("*", encode.served_folds("outer_home", k).alias("outer_fold"))
                   .withColumn("__stratum", F.col("outer_fold") * 100 + F.coalesce(F.col("price_bin"), F.lit(99))))
    # Every key set's statistics read this table, so it is computed once.
    outer_train = (splits.stratified_folds(outer_train, "SaleID", "__stratum", k, seed, purpose="inner")
                   .withColumnRenamed("fold", "inner_fold").drop("__stratum").cache())
    valid = base.withColumn("outer_fold", F.col("outer_home")).withColumn("role", F.lit("valid"))
    test_rows = (te.select("SaleID", *keys, F.col("notRepairedDamage").alias("damage"), "power", "kilometer")
                 .select("*", F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias("outer_fold"))
                 .withColumn("role", F.lit("test")).withColumn("price", F.lit(None).cast("bigint")))
    ev = valid.select("SaleID", "outer_fold", "role", "price", *keys, *ctx_cols).unionByName(
        test_rows.select("SaleID", "outer_fold", "role", "price", *keys, *ctx_cols))
    enc_tr, enc_ev = encode.nested_encode(outer_train, ev, presets.ENCODER_SPECS, k=k)
    enc_tr = enc_tr.withColumn("role", F.lit("train"))
    stat_cols = [f"{p}_{s}" for _, p, names in presets.ENCODER_SPECS for s in [*names, "count", "log_count"]]
    out = enc_tr.select("SaleID", "outer_fold", "role", *keys, *stat_cols).unionByName(
        enc_ev.select("SaleID", "outer_fold", "role", *keys, *stat_cols))
    # Target-free context per outer fold, from that fold's training rows.
    ctx_train = outer_train.select("outer_fold", *keys, *ctx_cols)
    rate = (ctx_train.where(F.col("brand").isNotNull()).groupBy("outer_fold", "brand")
            .agg(F.avg("damage").alias("brand_dmg_rate")))
    bm = (ctx_train.where(F.col("brand").isNotNull() & F.col("model").isNotNull())
          .groupBy("outer_fold", "brand", "model")
          .agg(F.avg("power").alias("bm_power_mean"), F.avg("kilometer").alias("bm_kilometer_mean")))
    ba = (ctx_train.where(F.col("brand").isNotNull() & F.col("car_age_year").isNotNull())
          .groupBy("outer_fold", "brand", "car_age_year")
          .agg(F.avg("power").alias("ba_power_mean"), F.avg("kilometer").alias("ba_kilometer_mean")))
    out = (out.join(rate, ["outer_fold", "brand"], "left").join(bm, ["outer_fold", "brand", "model"], "left")
           .join(ba, ["outer_fold", "brand", "car_age_year"], "left"))
    out = out.select("SaleID", F.col("outer_fold").cast("int"), "role", *stat_cols, *NESTED_CONTEXT)
    return out, stat_cols, tr, te
