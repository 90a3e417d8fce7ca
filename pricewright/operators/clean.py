"""Cleaning and the whole derivation recipe of the listing tables.

Fill values (medians and modes) are computed in one aggregate per table and
come back to the driver as a handful of scalars; the row-level work is a
single projection that Catalyst fuses into the scan.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright import functions as X
from pricewright import presets


def power_step(power: str = "power", cap: float | None = presets.POWER_CAP):
    """Power with 0 as unknown and, if ``cap`` is set, capped; before filling."""
    p = X.sentinel_to_null(power, 0).cast("double")
    return X.clip_upper(p, cap) if cap is not None else p


def fill_values(df: DataFrame, medians: dict, modes: list[str]) -> dict:
    """Interpolated medians of the given expressions and smallest-on-tie modes.

    One aggregate computes every fill value of a table.
    """
    aggs = [F.median(expr).alias(f"median__{name}") for name, expr in medians.items()]
    aggs += [F.mode(c, True).alias(f"mode__{c}") for c in modes]
    if not aggs:
        return {}
    row = df.agg(*aggs).first()
    return row.asDict()


def impute_mode(df: DataFrame, cols: list[str]) -> DataFrame:
    """Fill nulls with each column's most frequent value, the smallest on ties."""
    values = fill_values(df, {}, cols)
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(values[f"mode__{c}"]).cast(df.schema[c].dataType))
                           for c in cols})


def clean_power(df: DataFrame, power: str = "power", cap: float | None = presets.POWER_CAP) -> DataFrame:
    """Power: 0 is unknown, above ``cap`` capped, unknowns take the median."""
    step = power_step(power, cap)
    med = fill_values(df, {"power": step}, [])["median__power"]
    return df.withColumn(power, F.coalesce(step, F.lit(med).cast("double")))


@dataclass(frozen=True)
class Recipe:
    """Which cleaning and derivation steps a preset applies."""

    clip_power: bool = True
    mode_fill: tuple = tuple(presets.CATEGORY_FILL_COLUMNS)
    fill_damage: bool = False
    km_per_year: bool = True
    age_year: bool = True
    buckets: bool = True
    crosses: tuple = tuple(c[0] for c in presets.NAMED_CROSSES)
    extras: bool = True
    usage_bucket: bool = False
    keep_dates: bool = False
    drop: tuple = field(default_factory=tuple)


RECIPES = {
    "screen": Recipe(clip_power=False, mode_fill=(), km_per_year=False, age_year=False,
                     buckets=False, crosses=(), extras=False),
    "basic": Recipe(clip_power=False, mode_fill=(), age_year=False, buckets=False,
                    crosses=(), extras=False),
    "clean": Recipe(age_year=False, buckets=False, crosses=(), extras=False),
    "audit": Recipe(fill_damage=True, age_year=False, buckets=False, crosses=(), extras=False),
    "bucketed": Recipe(crosses=("v_0_plus_v_12", "v_5_x_v_12"), extras=False),
    "extended": Recipe(crosses=("v_0_plus_v_12", "v_5_x_v_12"), usage_bucket=True),
    "cv": Recipe(),
    "nested": Recipe(),
}


def preprocess(df: DataFrame, recipe: str | Recipe = "cv", fit_on: DataFrame | None = None) -> DataFrame:
    """Clean one listing table and derive the features of a preset.

    Fill values come from ``df`` itself, as the listing recipes fill each
    table from its own statistics, or from ``fit_on`` when given (fit on
    training rows, apply to new ones).  Output: the raw columns without the two
    dates, with power, model and damage cleaned, plus date parts, car age,
    usage ratios, crosses, row spread and bucket labels as the preset asks.
    """
    r = RECIPES[recipe] if isinstance(recipe, str) else recipe
    power = power_step("power", presets.POWER_CAP if r.clip_power else None)
    damage = X.coerce_numeric("notRepairedDamage")
    mode_cols = list(r.mode_fill)
    medians = {"power": power}
    source = fit_on if fit_on is not None else df
    fills = fill_values(source.select("power", *mode_cols, "notRepairedDamage"),
                        medians, mode_cols)
    dmg_fill = None
    if r.fill_damage:
        dmg_fill = source.select(damage.alias("d")).agg(F.mode("d", True)).first()[0]

    days = X.age_days("regDate", "creatDate")
    cols = {
        "power": F.coalesce(power, F.lit(fills["median__power"]).cast("double")),
        "model": X.sentinel_to_null("model", 0),
        "notRepairedDamage": F.coalesce(damage, F.lit(dmg_fill).cast("double")) if r.fill_damage else damage,
        "reg_year": X.date_year("regDate"),
        "reg_month": X.date_month("regDate"),
        "creat_year": X.date_year("creatDate"),
        "creat_month": X.date_month("creatDate"),
        "car_age_days": days,
    }
    for c in mode_cols:
        cols[c] = F.coalesce(F.col(c), F.lit(fills[f"mode__{c}"]).cast("double"))
    out = df.withColumns(cols)
    derived = {}
    if r.age_year:
        derived["car_age_year"] = X.age_years("car_age_days")
    if r.km_per_year:
        derived["km_per_year"] = X.safe_ratio("kilometer", F.col("car_age_days") / F.lit(365.0))
    for name, left, op, right in presets.NAMED_CROSSES:
        if name in r.crosses:
            derived[name] = X.named_cross(left, op, right)
    if r.buckets:
        derived["power_bucket"] = X.bucket_power("power")
        derived["kilometer_bucket"] = X.bucket_kilometer("kilometer")
    out = out.withColumns(derived) if derived else out
    if r.extras:
        out = out.withColumns({
            "v_row_std": X.row_std(presets.MEASURES),
            "power_age_ratio": X.safe_ratio("power", "car_age_year"),
            "dmg_x_age": F.col("notRepairedDamage") * F.col("car_age_year"),
            "age_bucket": X.bucket_age("car_age_year"),
        })
    if r.usage_bucket:
        out = out.withColumn("usage_bucket", X.bucket_usage("km_per_year"))
    if not r.keep_dates:
        out = out.drop("regDate", "creatDate")
    return out.drop(*r.drop) if r.drop else out


def select_features(df: DataFrame, id_col: str = presets.ID, target: str = presets.TARGET,
                    drop: tuple | list = ()) -> list[str]:
    """Feature columns: all but id, target and a drop list, in table order."""
    skip = {id_col, target, *drop}
    return [c for c in df.columns if c not in skip]
