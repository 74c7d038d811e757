"""Declared schemas of the raw and panel tables, and their readers.

Readers never infer a schema. A table is stored as ``{name}.parquet`` (a file
or a folder of part files) below a data folder given by the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MEASURES = [
    "wind",
    "solar",
    "consumption",
    "coal",
    "wind_forecast",
    "solar_forecast",
    "consumption_forecast",
    "price_eur_per_mwh",
]
PRICE = "price_eur_per_mwh"
DRIVERS = [m for m in MEASURES if m != PRICE]

SCHEMAS: dict[str, T.StructType] = {
    "generation_readings": T.StructType(
        [
            T.StructField("area", T.StringType()),
            T.StructField("validfrom", T.TimestampType()),
            T.StructField("validto", T.TimestampType()),
            T.StructField("type", T.LongType()),
            T.StructField("capacity", T.DoubleType()),
            T.StructField("lastupdate", T.TimestampType()),
        ]
    ),
    "feed_extracts": T.StructType(
        [
            T.StructField("area", T.StringType()),
            T.StructField("feed", T.StringType()),
            T.StructField("ts", T.TimestampType()),
            T.StructField("seq", T.LongType()),
            T.StructField("value", T.DoubleType()),
        ]
    ),
    "price_quotes": T.StructType(
        [
            T.StructField("stamp", T.StringType()),
            T.StructField("area", T.StringType()),
            T.StructField("price_eur_per_mwh", T.DoubleType()),
        ]
    ),
    "grid_areas": T.StructType(
        [
            T.StructField("area", T.StringType()),
            T.StructField("name", T.StringType()),
            T.StructField("tz", T.StringType()),
            T.StructField("country", T.StringType()),
        ]
    ),
    "market_panel": T.StructType(
        [T.StructField("series_id", T.StringType()), T.StructField("ts", T.TimestampType())]
        + [T.StructField(m, T.DoubleType()) for m in MEASURES]
    ),
    "source_types": T.StructType(
        [
            T.StructField("type", T.LongType()),
            T.StructField("name", T.StringType()),
            T.StructField("unit", T.StringType()),
        ]
    ),
    "public_holidays": T.StructType(
        [T.StructField("holiday_date", T.DateType()), T.StructField("name", T.StringType())]
    ),
}
SCHEMAS["market_history"] = SCHEMAS["market_panel"]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Reads one of the known tables with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_panel(spark: SparkSession, data_dir: str, name: str = "market_panel") -> DataFrame:
    """The hourly panel; ``name`` may choose the archived one of further series, market_history."""
    return read_table(spark, data_dir, name)


def read_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "public_holidays")


def read_series_csv(spark: SparkSession, path: str, value_cols: list[str], ts_col: str = "ts") -> DataFrame:
    """Reads a time-indexed CSV export whose first column holds timestamps with UTC offsets.

    Infinity spellings are kept as infinities so that profiles can count them
    before cleaning.
    """
    schema = T.StructType([T.StructField(ts_col, T.TimestampType())] + [T.StructField(c, T.DoubleType()) for c in value_cols])
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("positiveInf", "inf")
        .option("negativeInf", "-inf")
        .option("timestampFormat", "yyyy-MM-dd HH:mm:ssXXX")
        .csv(path)
    )
