"""Ingest validation: flag rule breaches per listing and split clean from quarantined rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright import functions as X
from pricewright.plans import common
from pricewright.plans import sqlparts as S
from pricewright.session import scratch_path
from pricewright.sources.sinks import write_table
from pricewright.sources.tables import listing_schema, read_delimited

FLAGS = ["bad_reg_date", "bad_creat_date", "reg_after_listing", "power_unknown", "power_outlier",
         "model_unknown", "damage_unknown", "missing_category", "bad_price"]


def _false_if_null(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def flag_listings(df: DataFrame, has_price: bool) -> DataFrame:
    """Add one never-null boolean per rule and the quarantine decision."""
    reg, creat = X.parse_yyyymmdd("regDate"), X.parse_yyyymmdd("creatDate")
    flags = {
        "bad_reg_date": reg.isNull(),
        "bad_creat_date": creat.isNull(),
        "reg_after_listing": _false_if_null(reg > creat),
        "power_unknown": _false_if_null(F.col("power") == 0),
        "power_outlier": _false_if_null(F.col("power") > 600),
        "model_unknown": F.col("model").isNull() | _false_if_null(F.col("model") == 0),
        "damage_unknown": F.col("notRepairedDamage").isNull() | _false_if_null(F.col("notRepairedDamage") == "-"),
        "missing_category": F.col("bodyType").isNull() | F.col("fuelType").isNull() | F.col("gearbox").isNull(),
        "bad_price": (F.col("price").isNull() | _false_if_null(F.col("price") <= 0)) if has_price else F.lit(False),
    }
    out = df.withColumns(flags)
    return out.withColumn("quarantined", F.col("bad_creat_date") | F.col("bad_price"))


def listing_ingest_validation(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Validate both listing tables; write clean and quarantined rows as separate tables.

    The tables are read with their schema checked by column name.  The flag
    report is read back from the two written tables, ``clean`` and
    ``quarantined`` under ``out_dir``.
    """
    tr = flag_listings(common.train(spark, root), True).withColumn("split", F.lit("train"))
    te = flag_listings(common.test(spark, root), False).withColumn("split", F.lit("test"))
    rows = tr.unionByName(te, allowMissingColumns=True)
    out_dir = out_dir or scratch_path(spark, "ingest")
    clean = write_table(rows.where(~F.col("quarantined")), f"{out_dir}/clean")
    quarantined = write_table(rows.where("quarantined"), f"{out_dir}/quarantined")
    return spark.read.schema(rows.schema).parquet(clean, quarantined).select(
        "SaleID", "split", *FLAGS, "quarantined")


def import_raw_listings(spark: SparkSession, train_path: str, test_path: str, out_dir: str | None = None) -> DataFrame:
    """Load the raw space-delimited listing files into typed tables.

    Writes ``car_train`` and ``car_test`` as Parquet under ``out_dir`` and
    returns both as one table with their ``split``; test listings have no price.
    """
    out_dir = out_dir or scratch_path(spark, "raw-import")
    parts = []
    for split, path in (("train", train_path), ("test", test_path)):
        schema = listing_schema(with_price=split == "train")
        table = write_table(read_delimited(spark, path, schema), f"{out_dir}/car_{split}.parquet")
        parts.append(spark.read.schema(schema).parquet(table).withColumn("split", F.lit(split)))
    rows = parts[0].unionByName(parts[1], allowMissingColumns=True)
    columns = [c for c in rows.columns if c not in ("split", "price")]
    at = columns.index("creatDate") + 1
    return rows.select("split", *columns[:at], "price", *columns[at:])


def _flags_sql(t: str, has_price: bool) -> str:
    bad_price = "(price IS NULL OR price <= 0)" if has_price else "false"
    return f"""SELECT SaleID, '{'train' if has_price else 'test'}' AS split,
    {S.date('regDate')} IS NULL AS bad_reg_date, {S.date('creatDate')} IS NULL AS bad_creat_date,
    coalesce({S.date('regDate')} > {S.date('creatDate')}, false) AS reg_after_listing,
    coalesce(power = 0, false) AS power_unknown, coalesce(power > 600, false) AS power_outlier,
    (model IS NULL OR model = 0) AS model_unknown,
    (notRepairedDamage IS NULL OR notRepairedDamage = '-') AS damage_unknown,
    (bodyType IS NULL OR fuelType IS NULL OR gearbox IS NULL) AS missing_category,
    {bad_price} AS bad_price, ({S.date('creatDate')} IS NULL OR {bad_price}) AS quarantined FROM {t}"""


LISTING_INGEST_VALIDATION_SQL = _flags_sql("car_train", True) + "\nUNION ALL\n" + _flags_sql("car_test", False)
