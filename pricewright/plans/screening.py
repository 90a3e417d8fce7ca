"""Screening jobs: redundant measure crosses and residual correlations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright import presets
from pricewright.operators import screen
from pricewright.plans import common
from pricewright.plans.common import union_all


def redundant_cross_filter(spark: SparkSession, root: str, threshold: float = 0.95) -> DataFrame:
    """Pairwise crosses flagged when they nearly duplicate a single measure."""
    df = common.train(spark, root)
    return screen.redundancy_filter(df, screen.cross_candidates(), presets.MEASURES, threshold)


def _r_sql(a: str, b: str) -> str:
    return (f"CASE WHEN regr_count({a}, {b}) >= 2 AND regr_sxx({a}, {b}) > 0 AND regr_syy({a}, {b}) > 0 "
            f"THEN least(1.0, abs(regr_sxy({a}, {b}) / sqrt(regr_sxx({a}, {b}) * regr_syy({a}, {b})))) END")


def _cross_rows_sql() -> str:
    parts = []
    for i, a in enumerate(presets.MEASURES):
        for b in presets.MEASURES[i + 1:]:
            for k, op in (("x", "*"), ("plus", "+")):
                rs = ", ".join(_r_sql(f"({a} {op} {b})", v) for v in presets.MEASURES)
                parts.append(f"SELECT '{a}_{k}_{b}' AS feature, list_max(list_filter([{rs}], lambda x: x IS NOT NULL)) AS m FROM car_train")
    return union_all(parts)


REDUNDANT_CROSS_FILTER_SQL = f"""SELECT feature, m AS max_abs_r, coalesce(NOT (m > 0.95), true) AS kept FROM ({_cross_rows_sql()})"""

RESIDUAL_COLUMNS = ["power", "kilometer", *presets.MEASURES]


def residual_correlation_screen(spark: SparkSession, root: str) -> DataFrame:
    """Listing columns ranked by |r| with each model's out-of-fold residual."""
    preds = (common.predictions(spark, root).where(F.col("split") == "oof")
             .select("SaleID", "model", (F.col("price") - F.col("prediction")).alias("residual")))
    joined = preds.join(common.train(spark, root).select("SaleID", *RESIDUAL_COLUMNS), "SaleID")
    return screen.residual_screen(joined, "residual", RESIDUAL_COLUMNS, by=["model"])


RESIDUAL_CORRELATION_SCREEN_SQL = f"""WITH j AS (SELECT p.model, p.price - p.prediction AS res, t.* FROM member_predictions p
    JOIN car_train t USING (SaleID) WHERE p.split = 'oof'),
r AS ({union_all([f'''SELECT model, '{c}' AS "column", CASE WHEN regr_count(res, {c}) >= 2 AND regr_sxx(res, {c}) > 0
    AND regr_syy(res, {c}) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(res, {c}) / sqrt(regr_sxx(res, {c}) * regr_syy(res, {c})))) END AS r
    FROM j GROUP BY model''' for c in RESIDUAL_COLUMNS])})
SELECT model, "column", r, (row_number() OVER (PARTITION BY model ORDER BY abs(r) DESC NULLS LAST, "column"))::INTEGER AS rank FROM r"""
