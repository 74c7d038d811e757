"""Boosted trees and the models of each series, on made-up data."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace
from itertools import combinations
from math import factorial

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridcast.operators import evaluate as E
from gridcast.operators import series_models as M
from gridcast.operators import trees as T
from gridcast.plans import boosted as PB

HOURS = 24 * 60


@pytest.fixture(scope="module")
def planted():
    """y = 3*sin(x1) + x2 + noise; x3 is pure noise. The first 900 rows teach."""
    rng = np.random.default_rng(5)
    x = rng.uniform(-3, 3, size=(1200, 3))
    y = 3 * np.sin(x[:, 0]) + x[:, 1] + rng.normal(scale=0.5, size=1200)
    return T.to_levels(x, T.cut_points(x[:900], 16)), y, (np.arange(1200) < 900).astype(float)


def test_a_split_is_the_best_one():
    rng = np.random.default_rng(1)
    for trial in range(30):
        x = rng.integers(0, 4, size=(40, 3)).astype(float)
        x[rng.random(x.shape) < 0.1] = np.nan
        y = rng.normal(size=40) + np.nan_to_num(x[:, trial % 3])
        levels = T.to_levels(x, T.cut_points(x, 8))
        s = T.Settings(rounds=1, depth=1, step=1, min_weight=3, shrink=1)
        ((tree,), f), = T.boost(levels, y, np.ones(40), np.zeros((40, 1)), T.squared, s)

        def gain(left: np.ndarray) -> float:
            sides = [left, ~left]
            if min(side.sum() for side in sides) < 3:
                return 0.0
            return (sum(y[side].sum() ** 2 / (side.sum() + 1) for side in sides) - y.sum() ** 2 / 41) / 2

        best = max(gain(levels[:, j] <= cut) for j in range(3) for cut in range(levels.max() + 1))
        assert tree.gain[0] == pytest.approx(max(best, 0))
        left = levels[:, tree.feature[0]] <= tree.level[0]
        assert f[left, 0] == pytest.approx(y[left].sum() / (left.sum() + 1))


def test_squared_error_trees_beat_the_mean(planted):
    levels, y, weight = planted
    start = np.full((len(y), 1), y[:900].mean())
    trees, f = M.last(T.boost(levels, y, weight, start, T.squared, T.Settings()))
    assert np.mean((y - f[:, 0])[900:] ** 2) < 0.3 * np.var(y[900:])
    gain = np.zeros(3)
    for (tree,) in trees:
        np.add.at(gain, tree.feature, tree.gain)
    assert gain[2] < 0.1 * min(gain[:2])


def test_rows_without_weight_change_nothing(planted):
    levels, y, weight = planted
    s = T.Settings(rounds=5)
    start = np.zeros((len(y), 1))
    _, alone = M.last(T.boost(levels[:900], y[:900], weight[:900], start[:900], T.squared, s))
    _, beside = M.last(T.boost(levels, np.where(weight > 0, y, 1e9), weight, start, T.squared, s))
    assert np.array_equal(alone, beside[:900])


@pytest.mark.parametrize("q", [0.1, 0.9])
def test_pinball_boosting_reaches_its_quantile(planted, q):
    levels, y, weight = planted
    first = np.quantile(y[:900], q)
    level = np.array([q])
    _, f = M.last(T.boost(levels, y, weight, np.full((len(y), 1), first), T.pinball(level), T.Settings(), T.quantile_leaves(level, 5)))
    f = f[900:, 0]
    assert abs(np.mean(y[900:] <= f) - q) < 0.08
    loss = lambda f: np.mean(np.maximum(q * (y[900:] - f), (q - 1) * (y[900:] - f)))
    assert loss(f) < 0.8 * loss(first)


def test_gaussian_trees_find_mean_and_deviation():
    rng = np.random.default_rng(2)
    x = rng.uniform(-1, 1, size=(4000, 2))
    y = 5 * (x[:, 0] > 0) + rng.normal(size=4000) * np.where(x[:, 1] > 0, 4, 1)
    levels = T.to_levels(x, T.cut_points(x, 16))
    start = np.tile([y.mean(), np.log(y.std())], (4000, 1))
    s = T.Settings(rounds=150, depth=2, step=0.1, min_weight=20)
    _, f = M.last(T.boost(levels, y, np.ones(4000), start, T.gaussian(y.std(), caution=1), s))
    for side in (0, 1):
        assert np.exp(f[(x[:, 1] > 0.1) == side, 1][:50]).mean() == pytest.approx((1, 4)[side], rel=0.25)
        assert f[(x[:, 0] > 0) == side, 0].mean() == pytest.approx((0, 5)[side], abs=0.4)


def test_shapley_values_match_every_coalition():
    rng = np.random.default_rng(3)
    x = rng.normal(size=(60, 4))
    x[30:, 3] = 0.5
    y = 2 * x[:, 0] * (x[:, 1] > 0) + x[:, 2] + rng.normal(scale=0.1, size=60)
    levels = T.to_levels(x, T.cut_points(x, 8))
    trees, f = M.last(T.boost(levels, y, np.ones(60), np.zeros((60, 1)), T.squared, T.Settings(rounds=4, depth=3, step=0.5)))
    trees = [tree for (tree,) in trees]
    got = T.shapley(trees, levels)
    assert got.sum(axis=1) == pytest.approx(f[:, 0] - f[:, 0].mean())

    def value(row: np.ndarray, known: tuple) -> float:
        mixed = levels.copy()
        mixed[:, list(known)] = row[list(known)]
        return sum(tree.values[tree.leaves(mixed)].mean() for tree in trees)

    for i in range(0, 60, 9):
        for j in range(4):
            others = [k for k in range(4) if k != j]
            want = sum(
                factorial(n) * factorial(3 - n) / 24 * (value(levels[i], (*s, j)) - value(levels[i], s)) for n in range(4) for s in combinations(others, n)
            )
            assert got[i, j] == pytest.approx(want, abs=1e-9)


@pytest.fixture(scope="module")
def tables(tmp_path_factory, spark) -> str:
    """Sixty days of two series whose price depends on the hour and the wind, with gaps."""
    rng = np.random.default_rng(4)
    start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = []
    for s, level in (("a", 50.0), ("b", 90.0)):
        wind = rng.uniform(0, 100, HOURS)
        for i in range(HOURS):
            price = level + 20 * np.sin(2 * np.pi * i / 24) - 0.2 * wind[i] + rng.normal()
            rows.append((s, start + dt.timedelta(hours=i), float(wind[i]), *[10.0] * 6, None if i % 211 == 5 else float(price)))
    path = str(tmp_path_factory.mktemp("tables"))
    names = "wind double, solar double, consumption double, coal double, wind_forecast double, solar_forecast double, consumption_forecast double"
    panel = spark.createDataFrame(rows, f"series_id string, ts timestamp, {names}, price_eur_per_mwh double")
    panel.write.parquet(f"{path}/market_panel.parquet")
    spark.createDataFrame([(dt.date(2024, 1, 1), "New Year")], "holiday_date date, name string").write.parquet(f"{path}/public_holidays.parquet")
    return path


@pytest.fixture(scope="module")
def table(spark, tables):
    keep = ["series_id", "ts", "split", "hour", "wind", "current_price", M.ANCHOR, "price_eur_per_mwh_lag_23h"]
    return PB.split_table(spark, tables).select(*keep, *[f"target_t{h}" for h in (1, 2, 3)])


def test_models_do_not_depend_on_how_they_are_dealt(table):
    def fit(series: M.Series, h: int):
        yield series.rows(h, ~series.train & series.label(h)[1], predicted=M.point(series, h, replace(M.POINT, rounds=5))[1])

    features = ["hour", "wind", M.ANCHOR]
    found = [
        sorted(map(tuple, M.fit_each(table.repartition(n), "series_id", features, [1, 2, 3], fit, PB.FORECAST, slots=n).collect())) for n in (1, 3)
    ]
    assert found[0] == found[1] and len(found[0]) > 3000


def test_each_series_forecasts_beat_its_mean_and_hold_its_actuals(spark, tables, table, monkeypatch):
    monkeypatch.setattr(PB, "HORIZONS", [1, 3])
    monkeypatch.setattr(PB, "split_table", lambda *_: table)
    quick = replace(M.SPREAD, rounds=60, step=0.1, min_weight=10, shrink=5)
    error = F.col("actual") - F.col("predicted")
    for found in (
        PB.gaussian_forecast(spark, tables, settings=quick).withColumns({"low": F.expr("predicted - 2 * predicted_std"), "high": F.expr("predicted + 2 * predicted_std")}),
        PB.quantile_forecast(spark, tables, settings=quick).withColumnsRenamed({"q05": "low", "q95": "high"}),
        PB.bootstrap_interval(spark, tables, n_models=5, settings=quick).withColumnsRenamed({"lower": "low", "upper": "high"}),
    ):
        by = found.groupBy("series_id", "horizon").agg(
            F.sqrt(F.avg(error * error)).alias("rmse"), F.stddev("actual").alias("spread"), F.avg(F.expr("(actual between low and high)::int")).alias("inside"), F.count("*").alias("n")
        )
        rows = by.collect()
        assert len(rows) == 4
        assert all(r.rmse < 0.7 * r.spread and r.inside > 0.7 and r.n > 100 for r in rows), rows


def _made_series(n: int = 400) -> M.Series:
    rng = np.random.default_rng(6)
    x = rng.uniform(-1, 1, (n, 2))
    labels = (10 * (x[:, 0] > 0) + rng.normal(size=n))[:, None]
    return M.Series(np.arange(n), np.arange(n) < n - 50, T.to_levels(x, T.cut_points(x, 16)), np.full(n, np.nan), labels)


def test_gaussian_interval_and_metrics(spark):
    rows = [("a", 1, 10.0, 2.0, 12.0), ("a", 1, 0.0, 1.0, 5.0), ("a", 1, 1.0, None, 1.0), ("b", 2, -1.0, 0.5, -1.0)]
    df = spark.createDataFrame(rows, "series_id string, horizon int, predicted double, predicted_std double, actual double")
    out = E.gaussian_interval(df, 90).orderBy("series_id", "predicted").collect()
    first = [r for r in out if r["predicted"] == 10.0][0]
    assert first["lower"] == pytest.approx(10.0 - 1.645 * 2.0)
    assert first["upper"] == pytest.approx(10.0 + 1.645 * 2.0)
    assert [r for r in out if r["predicted_std"] is None][0]["lower"] is None
    m = {r["series_id"]: r for r in E.interval_metrics(E.gaussian_interval(df, 95), ["series_id", "horizon"]).collect()}
    assert m["a"]["n"] == 2
    assert m["a"]["coverage"] == pytest.approx(50.0)
    assert m["a"]["mean_width"] == pytest.approx(2 * 1.96 * 1.5)
    assert m["b"]["coverage"] == pytest.approx(100.0)
    with pytest.raises(ValueError):
        E.gaussian_interval(df, 70)


def test_the_first_of_equal_splits_is_taken():
    rng = np.random.default_rng(5)
    x = rng.integers(0, 8, 3000)
    y = x + rng.normal(size=3000)
    levels = np.stack([x, 7 - x], 1).astype(np.uint8) + np.uint8(1)  # both columns part the rows alike
    quantiles = np.array([0.05, 0.95])
    s = T.Settings(rounds=40, depth=3, min_weight=20)
    trees, _ = M.last(T.boost(levels, y, np.ones(3000), np.zeros((3000, 2)), T.pinball(quantiles), s, T.quantile_leaves(quantiles, 5)))
    assert not any(tree.feature.any() for grown in trees for tree in grown)
