"""The penalised spline equals a direct numpy fit with the same basis and choice of penalty, on made-up rows."""

from __future__ import annotations

import numpy as np
import pytest

from gridcast.operators import splines as SP


def spline_numpy(x: np.ndarray, y: np.ndarray, knots: int, grid: int):
    lo, hi = x.min(), x.max()
    u = (x - lo) / (hi - lo)
    k = np.quantile(u, [(j + 1) / (knots + 1) for j in range(knots)], method="inverted_cdf")

    def basis(v):
        return np.column_stack([np.ones_like(v), v, v**2, v**3] + [np.maximum(v - kk, 0) ** 3 for kk in k])

    a = basis(u)
    g = a.T @ a
    pen = np.diag([0.0] * 4 + [1.0] * knots) * np.trace(g) / g.shape[0]
    best = None
    for lam in SP.LAMBDAS:
        h = a @ np.linalg.pinv(g + lam * pen, rcond=1e-13, hermitian=True) @ a.T
        r = y - h @ y
        edf = np.trace(h)
        gcv = len(y) * (r @ r) / (len(y) - edf) ** 2
        if best is None or gcv < best[0]:
            best = (gcv, lam)
    lam = best[1]
    beta = np.linalg.pinv(g + lam * pen, rcond=1e-13, hermitian=True) @ a.T @ y
    ug = np.linspace(0, 1, grid)
    return lam, basis(ug) @ beta, lo + ug * (hi - lo)


def test_spline_matches_numpy(spark):
    rng = np.random.default_rng(2)
    data = {}
    for key, n in [("g1", 400), ("g2", 250)]:
        x = rng.uniform(0, 10, n)
        y = np.sin(x) * 5 + 0.3 * x + rng.normal(scale=1.0, size=n)
        data[key] = (x, y)
    rows = [(k, float(a), float(b)) for k, (xs, ys) in data.items() for a, b in zip(xs, ys)]
    rows += [("g1", None, 1.0), ("g1", float("nan"), 2.0), ("flat", 3.0, 1.0), ("flat", 3.0, 2.0)]
    df = spark.createDataFrame(rows, "g string, x double, y double")
    out = SP.spline_response(df, ["g"], "x", "y", knots=8, grid=30).toPandas()
    assert set(out["g"]) == {"g1", "g2"}
    for key, (x, y) in data.items():
        got = out[out["g"] == key].sort_values("point")
        lam, fitted, xs = spline_numpy(x, y, 8, 30)
        assert got["penalty"].iloc[0] == pytest.approx(lam)
        np.testing.assert_allclose(got["x"], xs, rtol=1e-12)
        np.testing.assert_allclose(got["fitted"], fitted, rtol=1e-6, atol=1e-6)
        assert got["r_squared"].iloc[0] > 0.8
        assert (got["upper"] >= got["lower"]).all()


def test_band_covers_the_true_curve_on_average(spark):
    """Averaged over replicates and grid points, the 95% band holds the true curve near its nominal rate."""
    rng = np.random.default_rng(8)
    rows = []
    for rep in range(40):
        x = rng.uniform(0, 10, 300)
        y = np.sin(x) * 5 + 0.3 * x + rng.normal(scale=1.0, size=300)
        rows += [(rep, float(a), float(b)) for a, b in zip(x, y)]
    df = spark.createDataFrame(rows, "rep int, x double, y double")
    out = SP.spline_response(df, ["rep"], "x", "y", knots=10, grid=30).toPandas()
    truth = np.sin(out["x"]) * 5 + 0.3 * out["x"]
    inside = (out["lower"] <= truth) & (truth <= out["upper"])
    assert out["rep"].nunique() == 40
    assert 0.85 <= inside.mean() <= 1.0
