"""Recursive feature elimination equals a direct numpy computation on made-up rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridcast.operators import linear as L

FEATURES = ["a", "b", "c", "d", "e", "f"]


def rfe_numpy(x: np.ndarray, y: np.ndarray, folds: int = 5):
    """(chosen size, raw coefficients with intercept first, removal order) by brute force."""
    n, p = x.shape
    mean, std = x.mean(axis=0), x.std(axis=0)
    std[std == 0] = 1.0
    z = (x - mean) / std

    def ols(zs, ys):
        a = np.column_stack([np.ones(len(zs)), zs])
        return np.linalg.lstsq(a, ys, rcond=None)[0]

    def eliminate(zs, ys):
        active, order, fits = list(range(p)), [], []
        while active:
            beta = ols(zs[:, active], ys)
            fits.append((list(active), beta))
            order.append(active.pop(int(np.argmin(np.abs(beta[1:])))))
        return fits, order

    q, r = divmod(n, folds)
    sizes = [q + 1] * r + [q] * (folds - r)
    bounds = np.cumsum([0] + sizes)
    cv = np.zeros(p)
    for k in range(folds):
        test = np.zeros(n, dtype=bool)
        test[bounds[k] : bounds[k + 1]] = True
        fits, _ = eliminate(z[~test], y[~test])
        for active, beta in fits:
            pred = beta[0] + z[test][:, active] @ beta[1:]
            cv[len(active) - 1] += np.mean((y[test] - pred) ** 2) / folds
    size = int(np.argmin(cv)) + 1
    fits, order = eliminate(z, y)
    active, beta = next((a, b) for a, b in fits if len(a) == size)
    coef = np.zeros(p + 1)
    coef[[j + 1 for j in active]] = beta[1:] / std[active]
    coef[0] = beta[0] - np.sum(coef[1:] * mean)
    return size, coef, order


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(11)
    out = {}
    for key, n in [("s1", 123), ("s2", 90)]:
        x = rng.normal(size=(n, len(FEATURES))) * [1.0, 5.0, 0.2, 3.0, 1.0, 2.0] + [0.0, 10.0, -3.0, 100.0, 0.0, 1.0]
        x[:, 4] = 7.0  # a constant input, which standardising must leave at scale 1
        y = 2.0 * x[:, 0] - 0.5 * x[:, 3] + 0.01 * x[:, 5] + rng.normal(size=n)
        out[key] = (x, y)
    return out


def test_rfe_matches_numpy(spark, rows):
    data = []
    for key, (x, y) in rows.items():
        n = len(y)
        q, r = divmod(n, 5)
        for i in range(n):
            data.append((key, 14, i + 1, n, *map(float, x[i]), float(y[i])))
    df = spark.createDataFrame(data, "series_id string, horizon int, pos long, n long, " + ", ".join(f"{c} double" for c in FEATURES) + ", label double")
    df = df.withColumn("fold", L.contiguous_fold(F.col("pos"), F.col("n"), 5))
    got = {r["series_id"]: r for r in L.rfe_fit(df, ["series_id"], FEATURES).collect()}
    for key, (x, y) in rows.items():
        size, coef, order = rfe_numpy(x, y)
        assert got[key]["n_selected"] == size
        assert got[key]["elimination"] == order
        np.testing.assert_allclose(got[key]["coef"], coef, rtol=1e-6, atol=1e-8)


def test_contiguous_fold_sizes(spark):
    df = spark.range(1, 24).select((F.col("id")).alias("pos"), F.lit(23).alias("n"))
    folds = [r["f"] for r in df.select(L.contiguous_fold(F.col("pos"), F.col("n"), 5).alias("f")).orderBy("pos").collect()]
    assert folds == [0] * 5 + [1] * 5 + [2] * 5 + [3] * 4 + [4] * 4


def test_hundreds_of_inputs_are_tested_and_added_up_in_shallow_expressions(spark):
    names = [f"x{i}" for i in range(300)]
    row = [float(i) for i in range(300)]
    table = spark.createDataFrame([[1, *row], [2, *row[:-1], None], [3, *row[:-1], float("nan")]], ", ".join(["id int", *[f"{n} double" for n in names]]))
    kept = table.filter(L.complete(names)).withColumn("coef", F.array(*[F.lit(float(i % 5)) for i in range(301)]))
    found = kept.select("id", L.gram.predict("coef", names).alias("y"))
    assert [tuple(r) for r in found.collect()] == [(1, float(sum((i + 1) % 5 * i for i in range(300))))]
    assert len(str(found._jdf.queryExecution().analyzed().treeString()).split("AND")) < 10
