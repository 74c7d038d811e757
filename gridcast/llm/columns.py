"""Keeps a table's other columns out of the way while an operator works on a few of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def set_aside(docs: DataFrame, used: list[str]) -> DataFrame:
    """The ``used`` columns, and all others as one column ``rest``, so that their names can't clash."""
    return docs.select(*used, F.struct(F.lit(0).alias("_"), *[c for c in docs.columns if c not in used]).alias("rest"))


def bring_back(rows: DataFrame, columns: list[str], used: list[str], changed: dict[str, Column]) -> DataFrame:
    """The original ``columns`` in their order: from ``changed``, as ``used`` ones from ``rows``, or from ``rest``."""
    return rows.select(*[changed[c].alias(c) if c in changed else F.col(c) if c in used else F.col("rest")[c].alias(c) for c in columns])
