"""Grouped least squares through sufficient statistics.

Ordinary least squares needs only ``n``, ``A'A``, ``A'y`` and ``y'y`` with
``A = [1, X]``, and these add across partitions. Narrow designs sum the
products with built-in aggregates, so a group may be of any size. Wide designs
(autoregressions with dozens of lags) take one matrix product for each group,
which must fit into a task: a series has one row an hour. Each small matrix is
then solved on an executor. Where columns are collinear, the slopes of least
Euclidean norm are taken; the intercept is free, so they don't depend on where
a column has its zero.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NARROW = 10  # designs up to this many regressors use plain aggregates; wider ones outgrow generated code
WIDE = 100  # more columns than this are tested and added up as one array


def complete(cols: Sequence[str]) -> Column:
    """True where all ``cols`` are present and not NaN.

    Many columns are tested as one array, since a conjunction of hundreds of terms can overflow the planner's stack.
    """
    if len(cols) > WIDE:
        return F.forall(F.array(*[F.col(c).cast("double") for c in cols]), lambda x: x.isNotNull() & ~F.isnan(x))
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(F.col(c))
    return cond


def gram_stats(df: DataFrame, groups: Sequence[str], features: Sequence[str], label: str) -> DataFrame:
    """Per group over rows with all values present: ``n``, ``xtx`` (row-major
    (p+1)x(p+1), intercept first), ``xty`` (p+1) and ``yty``."""
    groups, features = list(groups), list(features)
    rows = df.select(*groups, *[F.col(c).cast("double").alias(c) for c in features], F.col(label).cast("double").alias("_y"))
    if len(features) <= NARROW:
        return _gram_sql(rows.filter(complete([*features, "_y"])), groups, features)
    return _gram_tasks(rows, groups, features)


def _gram_sql(rows: DataFrame, groups: list[str], features: list[str]) -> DataFrame:
    a = [F.lit(1.0)] + [F.col(c) for c in features]
    p1 = len(a)
    aggs = [F.count(F.lit(1)).alias("n"), F.sum(F.col("_y") * F.col("_y")).alias("yty")]
    for i in range(p1):
        for j in range(i, p1):
            aggs.append(F.sum(a[i] * a[j]).alias(f"_g{i}_{j}"))
        aggs.append(F.sum(a[i] * F.col("_y")).alias(f"_b{i}"))
    s = rows.groupBy(*groups).agg(*aggs)
    xtx = F.array(*[F.col(f"_g{min(i, j)}_{max(i, j)}") for i in range(p1) for j in range(p1)])
    xty = F.array(*[F.col(f"_b{i}") for i in range(p1)])
    return s.select(*groups, "n", xtx.alias("xtx"), xty.alias("xty"), "yty")


def _gram_tasks(rows: DataFrame, groups: list[str], features: list[str]) -> DataFrame:
    """One matrix product for each group, so a worker holds one group's rows at a time.

    Incomplete rows are left out there, too: planning a filter over dozens of renamed columns can take all memory.
    """
    fields = [f"{f.name} {f.dataType.simpleString()}" for f in rows.schema.fields if f.name in groups]

    def products(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.dropna(subset=[*features, "_y"])
        if frame.empty:
            return pd.DataFrame(columns=[*order, "n", "xtx", "xty", "yty"])
        a = np.column_stack([np.ones(len(frame)), frame[features].to_numpy(float)])
        y = frame["_y"].to_numpy(float)
        found = dict(zip(groups, key, strict=True)) | {"n": len(y), "xtx": (a.T @ a).ravel(), "xty": a.T @ y, "yty": y @ y}
        return pd.DataFrame({c: [found[c]] for c in [*order, "n", "xtx", "xty", "yty"]})

    order = [f.name for f in rows.schema.fields if f.name in groups]
    schema = ", ".join([*fields, "n bigint, xtx array<double>, xty array<double>, yty double"])
    return rows.groupBy(*groups).applyInPandas(products, schema).select(*groups, "n", "xtx", "xty", "yty")


def min_norm_solve(xtx: np.ndarray, xty: np.ndarray, rcond: float = 1e-12) -> tuple[np.ndarray, np.ndarray]:
    """Intercept and slopes of least norm from the normal equations, intercept first, and the numerical rank.

    Works on one system or on a stack of them.
    """
    n = xtx[..., :1, 0]
    mean = xtx[..., 0, 1:] / n
    w, v = np.linalg.eigh(xtx[..., 1:, 1:] - n[..., None] * mean[..., :, None] * mean[..., None, :])
    # Rounding of the raw sums leaves traces in directions without variance.
    raw = np.diagonal(xtx, axis1=-2, axis2=-1)[..., 1:].max(axis=-1, initial=0)
    keep = w > rcond * np.maximum(w.max(axis=-1, initial=0), raw / 100)[..., None]
    along = np.einsum("...ji,...j->...i", v, xty[..., 1:] - mean * xty[..., :1])
    slopes = np.einsum("...ij,...j->...i", v, np.where(keep, along / np.where(keep, w, 1), 0))
    first = xty[..., :1] / n - np.sum(mean * slopes, axis=-1, keepdims=True)
    return np.concatenate([first, slopes], axis=-1), keep.sum(axis=-1) + 1


def solve(stats: DataFrame, groups: Sequence[str], min_rows: int = 1) -> DataFrame:
    """Coefficients per group from ``gram_stats``: ``coef`` (intercept first),
    ``rank``, ``sse`` (residual sum of squares) and ``n``. Groups with fewer
    than ``min_rows`` rows get no row."""
    groups = list(groups)
    key_fields = [f for f in stats.schema.fields if f.name in groups]
    schema = T.StructType(
        key_fields
        + [
            T.StructField("n", T.LongType()),
            T.StructField("coef", T.ArrayType(T.DoubleType())),
            T.StructField("rank", T.IntegerType()),
            T.StructField("sse", T.DoubleType()),
        ]
    )

    def run(batches):
        for pdf in batches:
            out = []
            for d in pdf.to_dict("records"):
                b = np.asarray(d["xty"], dtype=float)
                p1 = b.size
                g = np.asarray(d["xtx"], dtype=float).reshape(p1, p1)
                beta, rank = min_norm_solve(g, b)
                sse = float(d["yty"] - 2.0 * beta @ b + beta @ g @ beta)
                rec = {k: d[k] for k in groups}
                rec.update(n=int(d["n"]), coef=beta.tolist(), rank=int(rank), sse=max(sse, 0.0))
                out.append(rec)
            yield pd.DataFrame(out, columns=[f.name for f in schema.fields])

    return stats.filter(F.col("n") >= min_rows).mapInPandas(run, schema)


def fit(df: DataFrame, groups: Sequence[str], features: Sequence[str], label: str, min_rows: int = 1) -> DataFrame:
    """Least-squares fit per group; see ``solve`` for the output."""
    return solve(gram_stats(df, groups, features, label), groups, min_rows=min_rows)


def predict(coef: str | Column, features: Sequence[str]) -> Column:
    """``coef[0] + sum(coef[i] * x_i)`` as a column expression."""
    c = F.col(coef) if isinstance(coef, str) else coef
    if len(features) > WIDE:
        terms = F.zip_with(F.slice(c, 2, len(features)), F.array(*[F.col(f).cast("double") for f in features]), lambda b, x: b * x)
        return F.aggregate(terms, F.element_at(c, 1), lambda total, term: total + term)
    out = F.element_at(c, 1)
    for i, f in enumerate(features):
        out = out + F.element_at(c, i + 2) * F.col(f).cast("double")
    return out
