"""Reading the listing tables with an explicit, name-checked schema."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from pricewright import presets

_LONG = T.LongType()
_DOUBLE = T.DoubleType()
_STRING = T.StringType()

_LISTING_TYPES = {
    "SaleID": _LONG, "name": _LONG, "regDate": _LONG, "model": _DOUBLE,
    "brand": _LONG, "bodyType": _DOUBLE, "fuelType": _DOUBLE,
    "gearbox": _DOUBLE, "power": _LONG, "kilometer": _DOUBLE,
    "notRepairedDamage": _STRING, "regionCode": _LONG, "seller": _LONG,
    "offerType": _LONG, "creatDate": _LONG,
    **{m: _DOUBLE for m in presets.MEASURES},
}


def listing_schema(with_price: bool = True) -> T.StructType:
    """Schema of a raw listing table; training tables carry ``price``."""
    fields = [T.StructField(c, _LISTING_TYPES[c], True) for c in presets.LISTING_COLUMNS]
    if with_price:
        fields.append(T.StructField("price", _LONG, True))
    return T.StructType(fields)


def feed_schema() -> T.StructType:
    """Schema of the listing change feed."""
    fields = list(listing_schema(True).fields)
    fields += [T.StructField("event_time", T.TimestampType(), True),
               T.StructField("received_at", T.TimestampType(), True)]
    return T.StructType(fields)


def prediction_schema() -> T.StructType:
    """Schema of the long base-model prediction table."""
    return T.StructType([
        T.StructField("SaleID", _LONG, True),
        T.StructField("split", _STRING, True),
        T.StructField("fold", T.IntegerType(), True),
        T.StructField("model", _STRING, True),
        T.StructField("price", _DOUBLE, True),
        T.StructField("prediction", _DOUBLE, True),
    ])


TABLE_SCHEMAS = {
    "car_train": lambda: listing_schema(True),
    "car_test": lambda: listing_schema(False),
    "car_feed": feed_schema,
    "member_predictions": prediction_schema,
}


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def check_schema(df: DataFrame, expected: T.StructType, name: str) -> DataFrame:
    """Select the expected columns by name, failing on a missing or mistyped one.

    Columns are matched by name, never by position; extra columns are
    dropped so later plans read only what they use.
    """
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in expected.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name}")
        elif actual[field.name] != field.dataType:
            problems.append(f"{field.name} is {actual[field.name].simpleString()}, "
                            f"expected {field.dataType.simpleString()}")
    if problems:
        raise ValueError(f"table {name}: " + "; ".join(problems))
    return df.select([field.name for field in expected.fields])


def read_table(spark: SparkSession, root: str, name: str, validate: bool = True) -> DataFrame:
    """Read one Parquet table of the data folder ``root``.

    Known tables are checked against their schema by column name.
    """
    df = spark.read.parquet(table_path(root, name))
    if validate and name in TABLE_SCHEMAS:
        df = check_schema(df, TABLE_SCHEMAS[name](), name)
    return df


def read_delimited(spark: SparkSession, path: str, schema: T.StructType,
                   sep: str = " ") -> DataFrame:
    """Read delimited text with a header into the columns and types of ``schema``.

    Columns are matched by their header names, so their order in the file does
    not matter; a missing one is an error and others are dropped.  White
    space is never collapsed: two adjacent separators enclose a null.
    """
    raw = (spark.read.option("header", True).option("sep", sep).option("encoding", "UTF-8")
           .option("quote", '"').option("escape", '"').csv(path))
    missing = [f.name for f in schema.fields if f.name not in raw.columns]
    if missing:
        raise ValueError(f"{path}: no column {', '.join(missing)}")
    return raw.select([raw[f"`{f.name}`"].cast(f.dataType).alias(f.name) for f in schema.fields])
