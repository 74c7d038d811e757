"""Penalised regression splines of one variable on another, for many groups at once.

The basis is cubic truncated powers on the input scaled to [0, 1] within
each group: ``1, u, u^2, u^3, (u - k_j)^3_+`` with knots ``k_j`` at
equally spaced quantiles. The knot coefficients carry a ridge penalty
``lambda`` (Ruppert, Wand and Carroll 2003), chosen per group by generalised
cross-validation. Everything after the knots comes from one Gram matrix per
group, a narrow design summed with Spark aggregates: the fit, the residual sum
of squares, the trace of the hat matrix (effective degrees of freedom), the
pointwise standard error of the curve (from the Bayesian posterior
covariance ``sigma^2 (X'X + lambda D)^-1``) and the R-squared.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridcast.operators import gram

LAMBDAS = [10.0**e for e in np.arange(-8.0, 4.01, 0.5)]


def _basis_names(knots: int) -> list[str]:
    return ["_u1", "_u2", "_u3", *[f"_k{j}" for j in range(knots)]]


def _solver():
    """Executor-side numpy steps, built as a closure so executors need only numpy."""

    def basis(u: np.ndarray, knots: np.ndarray) -> np.ndarray:
        cols = [np.ones_like(u), u, u**2, u**3] + [np.maximum(u - k, 0.0) ** 3 for k in knots]
        return np.column_stack(cols)

    def fit(d: dict, lambdas: list[float], grid: int, z: float) -> list[dict]:
        b = np.asarray(d["xty"], float)
        p1 = b.size
        g = np.asarray(d["xtx"], float).reshape(p1, p1)
        n, yty = float(d["n"]), float(d["yty"])
        knots = np.asarray(d["knots"], float)
        pen = np.zeros(p1)
        pen[4:] = 1.0
        scale = np.trace(g) / p1
        best = None
        for lam in lambdas:
            a = g + lam * scale * np.diag(pen)
            inv = np.linalg.pinv(a, rcond=1e-13, hermitian=True)
            beta = inv @ b
            sse = max(float(yty - 2.0 * beta @ b + beta @ g @ beta), 0.0)
            edf = float(np.trace(inv @ g))
            if n - edf <= 1.0:
                continue
            gcv = n * sse / (n - edf) ** 2
            if best is None or gcv < best[0]:
                best = (gcv, lam, beta, inv, sse, edf)
        if best is None:
            return []
        _, lam, beta, inv, sse, edf = best
        sigma2 = sse / (n - edf)
        sst = yty - b[0] ** 2 / n
        r2 = 1.0 - sse / sst if sst > 0 else None
        lo, hi = float(d["x_min"]), float(d["x_max"])
        u = np.linspace(0.0, 1.0, grid)
        xb = basis(u, knots)
        fitted = xb @ beta
        # Bayesian posterior covariance of the penalised fit (Wahba 1983; Nychka 1988), which
        # accounts for smoothing bias and so keeps pointwise bands near their nominal coverage.
        cov = inv
        se = np.sqrt(np.maximum(np.einsum("ij,jk,ik->i", xb, cov, xb) * sigma2, 0.0))
        x = lo + u * (hi - lo)
        return [
            {"point": i, "x": float(x[i]), "fitted": float(fitted[i]), "lower": float(fitted[i] - z * se[i]), "upper": float(fitted[i] + z * se[i]),
             "r_squared": r2, "edf": edf, "penalty": lam, "n": int(n)}
            for i in range(grid)
        ]

    return fit


def spline_response(df: DataFrame, groups: Sequence[str], x: str, y: str, knots: int = 10, grid: int = 50, z: float = 1.96) -> DataFrame:
    """Penalised cubic spline of ``y`` on ``x`` per group, evaluated at ``grid`` equally spaced inputs.

    Rows need both values present and finite. Output per group and grid point:
    ``point``, ``x``, ``fitted``, ``lower`` and ``upper`` (``fitted -/+ z`` standard
    errors of the curve, 95% for the default z), and per group ``r_squared``,
    ``edf`` (trace of the hat matrix), ``penalty`` (the chosen lambda, relative
    to the mean diagonal of the Gram matrix) and ``n``. Groups whose input is
    constant get no rows.
    """
    groups = list(groups)
    ok = F.col(x).isNotNull() & F.col(y).isNotNull() & ~F.isnan(F.col(x)) & ~F.isnan(F.col(y)) & (F.abs(F.col(x)) != float("inf")) & (F.abs(F.col(y)) != float("inf"))
    rows = df.filter(ok).select(*groups, F.col(x).cast("double").alias("_x"), F.col(y).cast("double").alias("_y"))
    probs = [(j + 1.0) / (knots + 1.0) for j in range(knots)]
    bounds = rows.groupBy(*groups).agg(
        F.min("_x").alias("x_min"), F.max("_x").alias("x_max"), F.percentile_approx("_x", probs, 10000).alias("_q")
    ).filter(F.col("x_max") > F.col("x_min"))
    span = F.col("x_max") - F.col("x_min")
    bounds = bounds.withColumn("knots", F.transform("_q", lambda q: (q - F.col("x_min")) / span)).drop("_q")
    u = (F.col("_x") - F.col("x_min")) / span
    cols = {"_u1": u, "_u2": u * u, "_u3": u * u * u}
    for j in range(knots):
        d = F.greatest(u - F.element_at("knots", j + 1), F.lit(0.0))
        cols[f"_k{j}"] = d * d * d
    design = rows.join(bounds, groups).withColumns(cols)
    stats = gram.gram_stats(design, groups, _basis_names(knots), "_y").join(bounds, groups)
    fit = _solver()
    key_fields = [f for f in stats.schema.fields if f.name in groups]
    out_fields = [
        T.StructField("point", T.IntegerType()), T.StructField("x", T.DoubleType()), T.StructField("fitted", T.DoubleType()),
        T.StructField("lower", T.DoubleType()), T.StructField("upper", T.DoubleType()), T.StructField("r_squared", T.DoubleType()),
        T.StructField("edf", T.DoubleType()), T.StructField("penalty", T.DoubleType()), T.StructField("n", T.LongType()),
    ]
    schema = T.StructType(key_fields + out_fields)

    def apply(batches):
        for pdf in batches:
            out = []
            for d in pdf.to_dict("records"):
                for r in fit(d, LAMBDAS, grid, z):
                    out.append({**{c: d[c] for c in groups}, **r})
            yield pd.DataFrame(out, columns=[f.name for f in schema.fields])

    return stats.mapInPandas(apply, schema)
