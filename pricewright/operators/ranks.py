"""Row numbers and exact quantiles over whole tables, without one task that sees all rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rank error of the sketch that brackets quantiles, as a share of the rows.
SKETCH_ACCURACY = 10_000


def number_rows(df: DataFrame, order: Sequence[str], name: str = "number") -> DataFrame:
    """Number all rows from 0 in the given order.

    Rows are sorted by range partitioning and written out, which fixes each
    row's partition and place in it; the rows before its partition are then
    added.  ``order`` should end with a key, so that equal values can lie in
    several partitions.
    """
    placed = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(
        "__place", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("__place", 33)
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition.
    starts = placed.groupBy(part.alias("__part")).count().select(
        "__part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("__start"))
    return placed.withColumn("__part", part).join(F.broadcast(starts), "__part").withColumn(
        name, F.col("__start") + F.col("__place").bitwiseAND((1 << 33) - 1)).drop("__part", "__start", "__place")


def exact_quantiles(values: DataFrame, group: str, value: str, probs: Sequence[float]) -> DataFrame:
    """``group, n, quantiles``: interpolated quantiles of each group, as exact as from sorted values.

    A sketch brackets every quantile between two values.  Rows below a bracket
    are only counted; those inside, a few in ten thousand, are counted by value
    and ordered.  There should be few groups; nulls are left out and a group
    without values gets null quantiles.
    """
    margin = 3.0 / SKETCH_ACCURACY
    sides = [min(1.0, max(0.0, p + side)) for p in probs for side in (-margin, margin)]
    brackets = values.groupBy(group).agg(F.count(value).alias("n"),
                                         F.percentile_approx(value, sides, SKETCH_ACCURACY).alias("sides"))
    number = F.sequence(F.lit(0), F.lit(len(probs) - 1))
    # One row per group.
    known = values.select(group, F.col(value).alias("__x")).where(F.col("__x").isNotNull()).join(F.broadcast(brackets), group)
    x = F.col("__x")
    # In small groups a quantile may lie between a bracket and the value next to it.
    around = known.groupBy(group).agg(F.array(*[
        F.struct(F.count_if(x < F.col("sides")[2 * i]).alias("below"), F.max(F.when(x < F.col("sides")[2 * i], x)).alias("last"),
                 F.min(F.when(x > F.col("sides")[2 * i + 1], x)).alias("next")) for i in range(len(probs))]).alias("around"))
    inside = known.select(group, "__x", F.explode(F.filter(number, lambda i: (
        x >= F.get("sides", 2 * i)) & (x <= F.get("sides", 2 * i + 1)))).alias("i")).groupBy(group, "i", "__x").count()
    upto = Window.partitionBy(group, "i").orderBy("__x")
    place = F.get(F.array(*[F.lit(float(p)) for p in probs]), F.col("i")) * (F.col("n") - 1)
    counted = (inside.join(brackets.select(group, "n"), group).join(around, group)
               .select(group, "i", "__x", place.alias("place"), F.get("around", F.col("i")).alias("side"),
                       F.sum("count").over(upto).alias("upto")))

    def at(row: Column) -> Column:
        inner = F.min(F.when(F.col("side.below") + F.col("upto") > row, x))
        return F.when(row < F.col("side.below"), F.col("side.last")).otherwise(F.coalesce(inner, F.col("side.next")))

    found = counted.groupBy(group, "i", "place", "side").agg(
        at(F.floor("place")).alias("low"), at(F.ceil("place")).alias("high"))
    between = F.when(F.col("low") == F.col("high"), F.col("low")).otherwise(
        (F.ceil("place") - F.col("place")) * F.col("low") + (F.col("place") - F.floor("place")) * F.col("high"))
    quantiles = found.groupBy(group).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("i", between.alias("q")))), lambda r: r["q"]).alias("quantiles"))
    return brackets.select(group, "n").join(quantiles, group, "left")
