"""Jobs over the base-model prediction table: error reports, stacking and blending."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricewright import functions as X
from pricewright import presets
from pricewright.operators import blend
from pricewright.plans import common
from pricewright.session import scratch_path
from pricewright.sources.sinks import write_predictions

M = presets.MEMBERS


def model_mae_report(spark: SparkSession, root: str) -> DataFrame:
    """Out-of-fold MAE of each model per fold and over all folds (fold null)."""
    rows = (common.predictions(spark, root)
            .where((F.col("split") == "oof") & F.col("price").isNotNull() & F.col("prediction").isNotNull())
            .select("model", "fold", F.abs(F.col("price") - X.floor_at("prediction")).alias("err")))
    per = rows.rollup("model", "fold").agg(F.count(F.lit(1)).alias("rows"), F.avg("err").alias("mae"),
                                           F.grouping_id().alias("g"))
    return per.where(F.col("g") < 3).select("model", F.col("fold").cast("int"), "rows", "mae")


MODEL_MAE_REPORT_SQL = """WITH r AS (SELECT model, fold, abs(price - greatest(prediction, 1.0)) AS err
    FROM member_predictions WHERE split = 'oof' AND price IS NOT NULL AND prediction IS NOT NULL)
SELECT model, fold::INTEGER AS fold, count(*)::BIGINT AS rows, avg(err) AS mae FROM r GROUP BY model, fold
UNION ALL SELECT model, NULL::INTEGER, count(*)::BIGINT, avg(err) FROM r GROUP BY model"""


def _test_means(spark: SparkSession, root: str) -> DataFrame:
    return (common.predictions(spark, root).where(F.col("split") == "test")
            .groupBy("model", "SaleID").agg(F.avg("prediction").alias("mean_pred"),
                                            F.count_if(F.col("prediction") < 1).alias("below")))


def prediction_summary(spark: SparkSession, root: str) -> DataFrame:
    """Range and mean of each model's fold-averaged, floored test predictions."""
    means = _test_means(spark, root).withColumn("p", X.floor_at("mean_pred"))
    return means.groupBy("model").agg(
        F.count("p").alias("listings"), F.min("p").alias("min_prediction"),
        F.max("p").alias("max_prediction"), F.avg("p").alias("mean_prediction"),
        F.sum("below").alias("below_one"))


PREDICTION_SUMMARY_SQL = """WITH m AS (SELECT model, SaleID, greatest(avg(prediction), 1.0) AS p,
    count(*) FILTER (WHERE prediction < 1) AS below FROM member_predictions WHERE split = 'test' GROUP BY model, SaleID)
SELECT model, count(p)::BIGINT AS listings, min(p) AS min_prediction, max(p) AS max_prediction,
    avg(p) AS mean_prediction, sum(below)::BIGINT AS below_one FROM m GROUP BY model"""


def submission_export(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Fold-averaged, floored test predictions per model; one CSV file set per model."""
    means = (_test_means(spark, root).where(F.col("mean_pred").isNotNull())
             .select("model", "SaleID", X.floor_at("mean_pred").alias("price")))
    out_dir = out_dir or scratch_path(spark, "submission")
    models = [r["model"] for r in means.select("model").distinct().collect()]
    for m in sorted(models):
        write_predictions(means.where(F.col("model") == m), f"{out_dir}/model={m}")
    return means


SUBMISSION_EXPORT_SQL = """SELECT model, SaleID, greatest(avg(prediction), 1.0) AS price FROM member_predictions
WHERE split = 'test' GROUP BY model, SaleID HAVING avg(prediction) IS NOT NULL"""


def _design(spark: SparkSession, root: str) -> DataFrame:
    return blend.design_table(common.predictions(spark, root), M).cache()


_DESIGN_SQL = """(SELECT SaleID, max(price) AS price,
    max(prediction) FILTER (WHERE model = 'gbt_mae') AS x0, max(prediction) FILTER (WHERE model = 'gbt_log') AS x1,
    max(prediction) FILTER (WHERE model = 'mlp') AS x2
    FROM member_predictions WHERE split = 'oof' GROUP BY SaleID
    HAVING max(price) IS NOT NULL AND x0 IS NOT NULL AND x1 IS NOT NULL AND x2 IS NOT NULL)"""


def ridge_stack(spark: SparkSession, root: str, alpha: float = 1.0) -> DataFrame:
    """Ridge stack of the three members with a free intercept and no scaling."""
    design = _design(spark, root)
    b, w = blend.ridge_solutions(design, M, [alpha])[0]
    mae = blend.score_weightings(design, M, [list(w)], floor=True, intercepts=[b])[0]
    rows = [("intercept", b, mae)] + [(m, float(x), mae) for m, x in zip(M, w)]
    design.unpersist()
    return spark.createDataFrame(rows, "term string, coef double, mae double")


def ridge_alpha_selection(spark: SparkSession, root: str) -> DataFrame:
    """Floored in-sample MAE of the ridge stack for each candidate penalty."""
    design = _design(spark, root)
    sols = blend.ridge_solutions(design, M, presets.RIDGE_ALPHAS)
    maes = blend.score_weightings(design, M, [list(w) for _, w in sols], floor=True,
                                  intercepts=[b for b, _ in sols])
    best = min(range(len(maes)), key=lambda i: (maes[i], i))
    design.unpersist()
    return spark.createDataFrame([(float(a), m, i == best) for i, (a, m) in enumerate(zip(presets.RIDGE_ALPHAS, maes))],
                                 "alpha double, mae double, chosen boolean")


def weighted_blend_apply(spark: SparkSession, root: str,
                         weights: dict | None = None) -> DataFrame:
    """Blend fold-averaged test predictions with normalised non-negative weights."""
    weights = weights or {"gbt_mae": 0.5, "gbt_log": -0.1, "mlp": 0.6}
    w = blend.positive_normalised([weights[m] for m in M])
    used = [m for m, x in zip(M, w) if x > 0]
    means = blend.fold_mean_table(common.predictions(spark, root), M)
    cond = F.lit(True)
    for m in used:
        cond = cond & F.col(m).isNotNull()
    return means.where(cond).select("SaleID", X.floor_at(blend.blend_expr(
        used, [x for x in w if x > 0])).alias("price"))


WEIGHTED_BLEND_APPLY_SQL = f"""WITH m AS (SELECT SaleID, avg(prediction) FILTER (WHERE model = 'gbt_mae') AS x0,
    avg(prediction) FILTER (WHERE model = 'mlp') AS x2 FROM member_predictions WHERE split = 'test' GROUP BY SaleID)
SELECT SaleID, greatest(0.0 + {0.5 / 1.1!r} * x0 + {0.6 / 1.1!r} * x2, 1.0) AS price FROM m
WHERE x0 IS NOT NULL AND x2 IS NOT NULL"""


def grid_blend_weights(spark: SparkSession, root: str) -> DataFrame:
    """Best blend weights on the 0.05 grid by out-of-fold MAE."""
    design = _design(spark, root)
    w, mae, n = blend.grid_blend(design, M)
    design.unpersist()
    return spark.createDataFrame([(w[0], w[1], w[2], mae, n)],
                                 "w_gbt_mae double, w_gbt_log double, w_mlp double, mae double, candidates int")


def refined_blend_weights(spark: SparkSession, root: str) -> DataFrame:
    """Grid winner refined by pattern search to 0.001 resolution."""
    design = _design(spark, root)
    start, _, _ = blend.grid_blend(design, M)
    w, mae = blend.refine_blend(design, M, start)
    design.unpersist()
    return spark.createDataFrame([(w[0], w[1], w[2], mae)],
                                 "w_gbt_mae double, w_gbt_log double, w_mlp double, mae double")


def transfer_blend_weights(spark: SparkSession, root: str) -> DataFrame:
    """Greedy weight-transfer blend by floored out-of-fold MAE."""
    design = _design(spark, root)
    w, mae = blend.transfer_blend(design, M)
    design.unpersist()
    return spark.createDataFrame([(w[0], w[1], w[2], mae)],
                                 "w_gbt_mae double, w_gbt_log double, w_mlp double, mae double")


def blend_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Out-of-fold MAE of each member, their mean, the transfer blend and the ridge stack."""
    design = _design(spark, root)
    tw, _ = blend.transfer_blend(design, M)
    b, sw = blend.ridge_solutions(design, M, [1.0])[0]
    k = len(M)
    entries = [(m, [1.0 if i == j else 0.0 for i in range(k)], 0.0) for j, m in enumerate(M)]
    entries += [("mean", [1.0 / k] * k, 0.0), ("blend", tw, 0.0), ("stack", list(sw), b)]
    maes = blend.score_weightings(design, M, [e[1] for e in entries], floor=True,
                                  intercepts=[e[2] for e in entries])
    design.unpersist()
    board = spark.createDataFrame([(e[0], m) for e, m in zip(entries, maes)], "entry string, mae double")
    return board.withColumn("rank", F.row_number().over(Window.orderBy("mae", "entry")).cast("int"))


def fold_stability_report(spark: SparkSession, root: str) -> DataFrame:
    """How stable each base model's out-of-fold error is across folds.

    Per model: its overall MAE, the mean, spread (sample std, min, max,
    range) of its per-fold MAEs, and how often the folds agree with the
    overall ranking: the share of folds where the model holds its overall
    rank, and the folds it wins.  Predictions are floored at 1; ranks break
    ties by model name.  The per-fold table has one row per (model, fold).
    """
    rows = (common.predictions(spark, root)
            .where((F.col("split") == "oof") & F.col("price").isNotNull() & F.col("prediction").isNotNull())
            .select("model", "fold", F.abs(F.col("price") - X.floor_at("prediction")).alias("err")))
    per = rows.groupBy("model", "fold").agg(F.avg("err").alias("mae"))
    overall = rows.groupBy("model").agg(F.avg("err").alias("overall_mae"))
    overall = overall.withColumn("overall_rank", F.row_number().over(Window.orderBy("overall_mae", "model")))
    ranked = (per.withColumn("fold_rank", F.row_number().over(Window.partitionBy("fold").orderBy("mae", "model")))
              .join(overall, "model"))
    return ranked.groupBy("model", "overall_mae").agg(
        F.count(F.lit(1)).alias("folds"), F.avg("mae").alias("mean_fold_mae"),
        F.stddev_samp("mae").alias("fold_mae_std"), F.min("mae").alias("min_fold_mae"),
        F.max("mae").alias("max_fold_mae"), (F.max("mae") - F.min("mae")).alias("fold_mae_range"),
        F.avg((F.col("fold_rank") == F.col("overall_rank")).cast("double")).alias("rank_agreement"),
        F.count_if(F.col("fold_rank") == 1).alias("folds_won"))


FOLD_STABILITY_REPORT_SQL = """WITH r AS (SELECT model, fold, abs(price - greatest(prediction, 1.0)) AS err
    FROM member_predictions WHERE split = 'oof' AND price IS NOT NULL AND prediction IS NOT NULL),
p AS (SELECT model, fold, avg(err) AS mae FROM r GROUP BY model, fold),
o AS (SELECT model, avg(err) AS overall_mae FROM r GROUP BY model),
orank AS (SELECT *, row_number() OVER (ORDER BY overall_mae, model) AS overall_rank FROM o),
k AS (SELECT p.*, row_number() OVER (PARTITION BY fold ORDER BY mae, model) AS fold_rank,
    orank.overall_mae, orank.overall_rank FROM p JOIN orank USING (model))
SELECT model, overall_mae, count(*)::BIGINT AS folds, avg(mae) AS mean_fold_mae, stddev_samp(mae) AS fold_mae_std,
    min(mae) AS min_fold_mae, max(mae) AS max_fold_mae, max(mae) - min(mae) AS fold_mae_range,
    avg(CASE WHEN fold_rank = overall_rank THEN 1.0 ELSE 0.0 END) AS rank_agreement,
    count(*) FILTER (WHERE fold_rank = 1)::BIGINT AS folds_won FROM k GROUP BY model, overall_mae"""


def ensemble_member_correlation(spark: SparkSession, root: str, members=M) -> DataFrame:
    """Pairwise Pearson correlation of the base models' out-of-fold residuals.

    Residuals are price minus the prediction floored at 1.  Weakly
    correlated members are the ones a blend can gain from; ``pair_mean_mae``
    is the MAE of the pair's plain mean next to each member's own MAE.
    Each listing's predictions are pivoted onto one row (one column per
    member, copies averaged), so no pairs of rows are formed; the price is
    taken from any of the listing's out-of-fold rows that carries it.
    """
    oof = common.predictions(spark, root).where((F.col("split") == "oof") & F.col("prediction").isNotNull())
    wide = (oof.groupBy("SaleID")
            .agg(F.max("price").cast("double").alias("price"),
                 *[F.avg(F.when(F.col("model") == m, X.floor_at("prediction"))).alias(m) for m in members])
            .where(F.col("price").isNotNull()))
    pairs = [(a, b) for i, a in enumerate(members) for b in members[i + 1:]]
    aggs = []
    for i, (a, b) in enumerate(pairs):
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        ra, rb = F.col("price") - F.col(a), F.col("price") - F.col(b)
        aggs += [F.count_if(both).alias(f"n{i}"),
                 F.corr(F.when(both, ra), F.when(both, rb)).alias(f"r{i}"),
                 F.avg(F.when(both, F.abs(ra))).alias(f"ma{i}"), F.avg(F.when(both, F.abs(rb))).alias(f"mb{i}"),
                 F.avg(F.when(both, F.abs(F.col("price") - (F.col(a) + F.col(b)) / 2))).alias(f"mm{i}")]
    row = wide.agg(*aggs)
    entries = F.array(*[F.struct(F.lit(a).alias("model_a"), F.lit(b).alias("model_b"),
                                 F.col(f"n{i}").alias("listings"), F.col(f"r{i}").alias("residual_corr"),
                                 F.col(f"ma{i}").alias("mae_a"), F.col(f"mb{i}").alias("mae_b"),
                                 F.col(f"mm{i}").alias("pair_mean_mae")) for i, (a, b) in enumerate(pairs)])
    return row.select(F.explode(entries).alias("e")).select("e.*")


def _member_correlation_sql() -> str:
    cols = ", ".join(f"avg(greatest(prediction, 1.0)) FILTER (WHERE model = '{m}') AS {m}" for m in M)
    parts = []
    for i, a in enumerate(M):
        for b in M[i + 1:]:
            parts.append(f"""SELECT '{a}' AS model_a, '{b}' AS model_b,
    count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL)::BIGINT AS listings,
    corr(CASE WHEN {a} IS NOT NULL AND {b} IS NOT NULL THEN price - {a} END,
         CASE WHEN {a} IS NOT NULL AND {b} IS NOT NULL THEN price - {b} END) AS residual_corr,
    avg(CASE WHEN {b} IS NOT NULL THEN abs(price - {a}) END) AS mae_a,
    avg(CASE WHEN {a} IS NOT NULL THEN abs(price - {b}) END) AS mae_b,
    avg(abs(price - ({a} + {b}) / 2)) AS pair_mean_mae FROM w""")
    return (f"WITH w AS (SELECT SaleID, max(price)::DOUBLE AS price, {cols} FROM member_predictions "
            f"WHERE split = 'oof' AND prediction IS NOT NULL GROUP BY SaleID HAVING max(price) IS NOT NULL)\n"
            + common.union_all(parts))


ENSEMBLE_MEMBER_CORRELATION_SQL = _member_correlation_sql()


def price_residual_by_segment(spark: SparkSession, root: str) -> DataFrame:
    """Out-of-fold error of each base model per brand and power class.

    Per (model, brand, power class): listings, MAE of the floored
    prediction and the mean residual (price minus prediction; positive
    means the model prices the segment too low).  Copies of a prediction
    row are averaged; the price is taken from any of the listing's
    out-of-fold rows that carries it.  Predictions whose listing is not in
    the training table are kept, with a null brand and class.  Power is
    cleaned as in the recipes (zero unknown, capped, median-filled).
    """
    from pricewright.operators import clean
    seg = clean.clean_power(common.train(spark, root)).select(
        "SaleID", "brand", X.bucket_power("power").alias("power_bucket"))
    per = (common.predictions(spark, root).where((F.col("split") == "oof") & F.col("prediction").isNotNull())
           .groupBy("SaleID", "model").agg(F.max("price").alias("p"), F.avg(X.floor_at("prediction")).alias("pred"))
           .withColumn("price", F.max("p").over(Window.partitionBy("SaleID")).cast("double"))
           .where(F.col("price").isNotNull()))
    err = F.col("price") - F.col("pred")
    return (per.join(seg, "SaleID", "left").groupBy("model", "brand", "power_bucket")
            .agg(F.count(F.lit(1)).alias("listings"), F.avg(F.abs(err)).alias("mae"),
                 F.avg(err).alias("mean_residual")))


def _segment_sql() -> str:
    from pricewright.plans.features import POWER_BUCKETS_SQL
    return f"""WITH seg AS (SELECT b.SaleID, t.brand, b.power_bucket FROM ({POWER_BUCKETS_SQL}) b JOIN car_train t USING (SaleID)),
pm AS (SELECT SaleID, model, max(price) AS p, avg(greatest(prediction, 1.0)) AS pred FROM member_predictions
    WHERE split = 'oof' AND prediction IS NOT NULL GROUP BY SaleID, model),
pp AS (SELECT *, (max(p) OVER (PARTITION BY SaleID))::DOUBLE AS price FROM pm)
SELECT model, brand, power_bucket, count(*)::BIGINT AS listings, avg(abs(price - pred)) AS mae,
    avg(price - pred) AS mean_residual FROM pp LEFT JOIN seg USING (SaleID) WHERE price IS NOT NULL
GROUP BY model, brand, power_bucket"""


PRICE_RESIDUAL_BY_SEGMENT_SQL = _segment_sql()


def model_error_by_listing_month(spark: SparkSession, root: str) -> DataFrame:
    """Out-of-fold error of each base model by the listing's creation year and month.

    Per (model, year, month): listings, MAE of the floored prediction and
    the mean residual (price minus prediction).  Year and month are read
    from the digits of ``creatDate``, so they survive an invalid day.
    Copies of a prediction row are averaged; the price is taken from any of
    the listing's out-of-fold rows that carries it; predictions whose
    listing is not in the training table keep a null month.
    """
    months = common.train(spark, root).select(
        "SaleID", X.date_year("creatDate").alias("creat_year"), X.date_month("creatDate").alias("creat_month"))
    per = (common.predictions(spark, root).where((F.col("split") == "oof") & F.col("prediction").isNotNull())
           .groupBy("SaleID", "model").agg(F.max("price").alias("p"), F.avg(X.floor_at("prediction")).alias("pred"))
           .withColumn("price", F.max("p").over(Window.partitionBy("SaleID")).cast("double"))
           .where(F.col("price").isNotNull()))
    err = F.col("price") - F.col("pred")
    return (per.join(months, "SaleID", "left").groupBy("model", "creat_year", "creat_month")
            .agg(F.count(F.lit(1)).alias("listings"), F.avg(F.abs(err)).alias("mae"),
                 F.avg(err).alias("mean_residual")))


def _month_sql() -> str:
    from pricewright.plans import sqlparts as S
    return f"""WITH m AS (SELECT SaleID, {S.year('creatDate')} AS creat_year, {S.month('creatDate')} AS creat_month FROM car_train),
pm AS (SELECT SaleID, model, max(price) AS p, avg(greatest(prediction, 1.0)) AS pred FROM member_predictions
    WHERE split = 'oof' AND prediction IS NOT NULL GROUP BY SaleID, model),
pp AS (SELECT *, (max(p) OVER (PARTITION BY SaleID))::DOUBLE AS price FROM pm)
SELECT model, creat_year, creat_month, count(*)::BIGINT AS listings, avg(abs(price - pred)) AS mae,
    avg(price - pred) AS mean_residual FROM pp LEFT JOIN m USING (SaleID) WHERE price IS NOT NULL
GROUP BY model, creat_year, creat_month"""


MODEL_ERROR_BY_LISTING_MONTH_SQL = _month_sql()
