"""A look at model inputs before training: what is missing, infinite or badly scaled."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.functions.numeric import finite, is_infinite, is_nan_or_null
from gridcast.plans import tables as TB
from gridcast.sources.tables import read_panel

AUDITED_SETS = ["all", "price_only", "no_weather", "weather_only"]


def audit_columns(table: DataFrame, keys: Sequence[str], features: Sequence[str], target: str, sets: Sequence[str], large: float = 1000.0) -> DataFrame:
    """Missing and infinite cells, value range and oversized features of ``table`` per key and feature set.

    Cells are counted one feature at a time, with partial sums before the shuffle. The feature sets are then
    put together from these few rows, so a feature in several sets is read once.
    """
    keys, columns = list(keys), [*features, target]
    cells = table.select(*keys, F.posexplode_outer(F.array(*[F.col(c).cast("double") for c in columns])).alias("_at", "_x"))
    per_column = cells.groupBy(*keys, "_at").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(is_nan_or_null("_x")).alias("_missing"),
        F.count_if(is_infinite("_x")).alias("_infinite"),
        F.min(finite("_x")).alias("_min"),
        F.max(finite("_x")).alias("_max"),
    )
    members = [(i, f, s, False) for s in sets for i, f in enumerate(features) if TB.in_feature_set(s, f)]
    members += [(len(features), target, s, True) for s in sets]
    named = table.sparkSession.createDataFrame(members, "_at int, _name string, feature_set string, _target boolean")
    is_target, oversized = F.col("_target"), F.greatest(F.abs("_min"), F.abs("_max")) > large
    return (
        per_column.join(F.broadcast(named), "_at")
        .groupBy(*keys, "feature_set")
        .agg(
            F.max("_n").alias("n_rows"),
            F.count_if(~is_target).cast("int").alias("n_features"),
            F.sum(F.when(is_target, 0).otherwise(F.col("_missing"))).alias("n_missing"),
            F.sum(F.when(is_target, 0).otherwise(F.col("_infinite"))).alias("n_infinite"),
            F.min(F.when(~is_target, F.col("_min"))).alias("min_value"),
            F.max(F.when(~is_target, F.col("_max"))).alias("max_value"),
            F.sum(F.when(is_target, F.col("_missing"))).alias("target_missing"),
            F.sum(F.when(is_target, F.col("_infinite"))).alias("target_infinite"),
            F.array_sort(F.collect_list(F.when(~is_target & oversized, F.col("_name")))).alias("large_features"),
        )
    )


def audit_features(spark: SparkSession, data_dir: str, target: str = "target_t14") -> DataFrame:
    """Audit of the multivariate feature table of the archived series per train and test part and feature set."""
    history = read_panel(spark, data_dir, "market_history")
    table = TB.multivariate_table(spark, data_dir, drop_incomplete=False, panel=history, clean=False)
    return audit_columns(TB.with_split(table, history), [*TB.KEYS, "split"], TB.feature_columns(table), target, AUDITED_SETS)
