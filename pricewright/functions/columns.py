"""Native column expressions used by the cleaning and feature recipes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricewright import presets

__all__ = [
    "col_of", "coerce_numeric", "nan_to_null", "sentinel_to_null", "clip_upper",
    "floor_at", "yyyymmdd_text", "date_year", "date_month", "parse_yyyymmdd",
    "age_days", "age_years", "safe_ratio", "named_cross", "row_std", "bucketize",
    "bucket_power", "bucket_kilometer", "bucket_age", "bucket_usage",
    "log1p_safe", "expm1", "log1p_div100", "sqrt_safe", "fourth_root", "boxcox",
    "seeded_hash", "HASH_RANGE",
]

# A finite decimal number: optional sign, digits with an optional fraction,
# and an optional exponent.  Anything else (placeholders, 'nan', hex or
# Java-style suffixed literals) is not a number.
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_MAX_DOUBLE = 1.7976931348623157e308

# seeded_hash yields values in [0, HASH_RANGE): 15 hex digits of an MD5.
HASH_RANGE = 1 << 60


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def coerce_numeric(c: str | Column, placeholder: str = presets.DAMAGE_PLACEHOLDER) -> Column:
    """Text to double; the placeholder, blanks and any non-decimal text give null."""
    text = F.regexp_replace(col_of(c).cast("string"), r"^\s+|\s+$", "")
    number = text.try_cast("double")
    ok = (text != F.lit(placeholder)) & text.rlike(_DECIMAL) & (F.abs(number) <= _MAX_DOUBLE)
    return F.when(ok, number)


def nan_to_null(c: str | Column) -> Column:
    """NaN is a value in Spark; treat it as missing."""
    x = col_of(c)
    return F.when(~F.isnan(x), x)


def sentinel_to_null(c: str | Column, value: float = 0) -> Column:
    """A sentinel code (0 for power and model) means missing."""
    x = col_of(c)
    return F.when(x != F.lit(value), x)


def clip_upper(c: str | Column, cap: float) -> Column:
    """Cap large values; null stays null (``least`` would turn null into the cap)."""
    x = col_of(c)
    return F.when(x > F.lit(cap), F.lit(float(cap))).otherwise(x.cast("double"))


def floor_at(c: str | Column, lo: float = presets.PREDICTION_FLOOR) -> Column:
    """max(value, lo) with null kept null (``greatest`` would return lo)."""
    x = col_of(c).cast("double")
    return F.when(x < F.lit(lo), F.lit(float(lo))).otherwise(x)


def yyyymmdd_text(c: str | Column) -> Column:
    """The integer as its decimal digits, or null unless exactly 8 digits."""
    text = col_of(c).cast("string")
    return F.when(text.rlike(r"^[0-9]{8}$"), text)


def date_year(c: str | Column) -> Column:
    """Digits 1-4 of a YYYYMMDD value, kept even when the date is invalid."""
    return F.substring(yyyymmdd_text(c), 1, 4).try_cast("int")


def date_month(c: str | Column) -> Column:
    """Digits 5-6 of a YYYYMMDD value (month 00 is kept as 0)."""
    return F.substring(yyyymmdd_text(c), 5, 2).try_cast("int")


def parse_yyyymmdd(c: str | Column) -> Column:
    """A real calendar date, or null."""
    return F.try_to_date(yyyymmdd_text(c), "yyyyMMdd")


def age_days(start: str | Column, end: str | Column) -> Column:
    """Days from ``start`` to ``end`` (YYYYMMDD integers); may be negative."""
    return F.datediff(parse_yyyymmdd(end), parse_yyyymmdd(start))


def age_years(days: str | Column) -> Column:
    """Whole years by floor division, so -1 day is -1 year."""
    return F.floor(col_of(days) / F.lit(365)).cast("int")


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """num / den, null when the denominator is zero or null."""
    return F.try_divide(col_of(num).cast("double"), col_of(den).cast("double"))


def named_cross(left: str, op: str, right: str) -> Column:
    """Sum or product of two measures; a null operand gives null."""
    a, b = F.col(left), F.col(right)
    return a + b if op == "+" else a * b


def row_std(cols: Sequence[str]) -> Column:
    """Sample standard deviation across columns, skipping nulls.

    Null when fewer than two values are present.  Computed from sums of
    deviations from the row's first present value (a shift that keeps the
    one-pass formula numerically stable), so the expression stays small
    and inside generated code.
    """
    xs = [col_of(c).cast("double") for c in cols]
    shift = F.coalesce(*xs)
    ds = [x - shift for x in xs]
    n = sum((F.when(x.isNotNull(), 1).otherwise(0) for x in xs), F.lit(0))
    s1 = sum((F.coalesce(d, F.lit(0.0)) for d in ds), F.lit(0.0))
    s2 = sum((F.coalesce(d * d, F.lit(0.0)) for d in ds), F.lit(0.0))
    var = (s2 - s1 * s1 / n) / (n - 1)
    return F.when(n >= 2, F.sqrt(F.greatest(var, F.lit(0.0))))


def bucketize(c: str | Column, edges: Sequence[float], labels: Sequence[str],
              right_closed: bool, null_label: str | None) -> Column:
    """Label a value by the interval of ``edges`` it falls in.

    ``labels`` has one more entry than ``edges``; the last label also takes
    everything beyond the last edge.  Right-closed intervals test ``<=``,
    left-closed ones ``<``.  A null value gets ``null_label`` (or the last
    label when ``null_label`` is None).
    """
    x = col_of(c)
    expr = F.when(x.isNull(), F.lit(null_label if null_label is not None else labels[-1]))
    for edge, label in zip(edges, labels):
        expr = expr.when(x <= F.lit(edge) if right_closed else x < F.lit(edge), F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))


def bucket_power(c: str | Column) -> Column:
    return bucketize(c, presets.POWER_EDGES, presets.POWER_LABELS, True, None)


def bucket_kilometer(c: str | Column) -> Column:
    return bucketize(c, presets.KILOMETER_EDGES, presets.KILOMETER_LABELS, False, None)


def bucket_age(c: str | Column) -> Column:
    return bucketize(c, presets.AGE_EDGES, presets.AGE_LABELS, True, presets.AGE_UNKNOWN)


def bucket_usage(c: str | Column) -> Column:
    return bucketize(c, presets.USAGE_EDGES, presets.USAGE_LABELS, False, presets.USAGE_UNKNOWN)


def log1p_safe(c: str | Column) -> Column:
    """ln(1 + x), null outside the domain x > -1."""
    x = col_of(c).cast("double")
    return F.when(x > -1, F.log1p(x))


def expm1(c: str | Column) -> Column:
    return F.expm1(col_of(c))


def log1p_div100(c: str | Column) -> Column:
    x = col_of(c).cast("double")
    return F.when(x > -100, F.log1p(x / 100.0))


def sqrt_safe(c: str | Column) -> Column:
    x = col_of(c).cast("double")
    return F.when(x >= 0, F.sqrt(x))


def fourth_root(c: str | Column) -> Column:
    x = col_of(c).cast("double")
    return F.when(x >= 0, F.pow(x, F.lit(0.25)))


def boxcox(c: str | Column, lam: float) -> Column:
    """Box-Cox transform for x > 0: (x^lam - 1) / lam, or ln x at lam = 0."""
    x = col_of(c).cast("double")
    if lam == 0:
        return F.when(x > 0, F.log(x))
    return F.when(x > 0, F.expm1(F.lit(lam) * F.log(x)) / F.lit(lam))


def seeded_hash(key: str | Column, seed: int, purpose: str) -> Column:
    """A 60-bit hash of (purpose, seed, key), the same in every engine.

    The purpose salt keeps samples, holdouts and folds drawn from one seed
    independent of each other.  It depends only on the key, never on
    partitioning or row order.
    """
    text = F.concat(F.lit(f"{purpose}:{seed}:"), col_of(key).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint")
