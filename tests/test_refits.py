"""Grouped and rolling least squares against numpy fits of the same rows, and backtests over a year of made-up hours."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from gridcast.operators import gram
from gridcast.plans import models as PM
from gridcast.plans import tables as TB

DAYS = 400


def centred_fit(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    slopes = np.linalg.pinv(x - x.mean(axis=0), rcond=1e-9) @ (y - y.mean())
    return np.append(y.mean() - x.mean(axis=0) @ slopes, slopes)


@pytest.mark.parametrize("width", [4, 20])
def test_collinear_columns_get_the_slopes_of_least_norm(spark, width):
    rng = np.random.default_rng(1)
    rows, want = [], {}
    for g in ("a", "b"):
        x = rng.normal(5, 1, size=(60, width))
        x[:, 1] = 0.866 if g == "a" else 2 * x[:, 0] + 1
        x[:, 2] = x[:, 3] + 7
        y = x @ rng.normal(size=width) + rng.normal(size=60)
        want[g] = centred_fit(x, y)
        rows += [(g, *map(float, r), float(v)) for r, v in zip(x, y, strict=True)]
    names = [f"x{i}" for i in range(width)]
    df = spark.createDataFrame(rows, ", ".join(["g string", *[f"{n} double" for n in names], "y double"]))
    got = gram.fit(df, ["g"], names, "y").collect()
    for r in got:
        assert r.rank == width - 1
        assert r.coef == pytest.approx(want[r.g].tolist(), abs=1e-6)


@pytest.fixture(scope="module")
def year(spark, tmp_path_factory) -> tuple[str, pd.DataFrame]:
    """Over a year of one made-up series' hours, a few absent or without a price, and its calendar inputs."""
    rng = np.random.default_rng(4)
    start = dt.datetime(2023, 3, 1, 15, tzinfo=dt.timezone.utc)
    hours = [i for i in range(24 * DAYS) if i % 997]
    price = {i: 60 + 15 * np.sin(2 * np.pi * i / 24) + 10 * np.cos(2 * np.pi * i / 8766) + rng.normal(scale=5) for i in hours}
    rows = [("a", start + dt.timedelta(hours=i), *[1.0] * 7, None if i % 503 == 1 else float(price[i])) for i in hours]
    path = str(tmp_path_factory.mktemp("year"))
    columns = [f"{m} double" for m in ("wind", "solar", "consumption", "coal", "wind_forecast", "solar_forecast", "consumption_forecast", "price_eur_per_mwh")]
    spark.createDataFrame(rows, ", ".join(["series_id string", "ts timestamp", *columns])).write.parquet(f"{path}/market_panel.parquet")
    spark.createDataFrame([(dt.date(2023, 12, 25), "Christmas")], "holiday_date date, name string").write.parquet(f"{path}/public_holidays.parquet")
    features = TB.origin_features(spark, path).selectExpr("unix_seconds(ts) div 3600 as hour", *TB.CALENDAR_INPUTS, "target_t1", "target_t38")
    return path, features.toPandas().sort_values("hour")


def metrics_of(rows: pd.DataFrame, h: int, windows: list[tuple[int, int, int, int]]) -> tuple[int, float]:
    """Forecast count and RMSE of fits on hours [a, b) scored on [c, d)."""
    rows = rows.dropna(subset=[f"target_t{h}"])
    errors = []
    for a, b, c, d in windows:
        fit, test = (rows[(rows["hour"] >= lo) & (rows["hour"] < hi)] for lo, hi in ((a, b), (c, d)))
        coef = centred_fit(fit[TB.CALENDAR_INPUTS].to_numpy(float), fit[f"target_t{h}"].to_numpy(float))
        errors.append(coef[0] + test[TB.CALENDAR_INPUTS].to_numpy(float) @ coef[1:] - test[f"target_t{h}"].to_numpy(float))
    joined = np.concatenate(errors)
    return len(joined), float(np.sqrt(np.mean(joined**2)))


def test_folds_of_a_year_match_refits(spark, year):
    path, rows = year
    first, last = rows["hour"].min(), rows["hour"].max()
    got = {(r.fold, r.horizon): r for r in PM.fold_metrics(spark, path).where("horizon in (1, 38)").collect()}
    folds = [i for i in range(99) if first + 24 * (365 + 7 * i + 7) <= last]
    assert {f for f, _ in got} == set(folds) and len(folds) >= 3
    for (fold, h), r in got.items():
        a = first + 24 * 7 * fold
        n, rmse = metrics_of(rows, h, [(a, a + 24 * 365, a + 24 * 365, a + 24 * 372)])
        assert r.n == n and r.rmse == pytest.approx(rmse, rel=1e-6)


def test_folds_keep_totals_between_their_bounds_only(spark, year, monkeypatch):
    kept, totals = [], PM.L.day_gram_prefix
    monkeypatch.setattr(PM.L, "day_gram_prefix", lambda *given: kept.append(totals(*given)) or kept[0])
    PM.mean_importance(spark, year[0])
    assert 0 < kept[0].where("horizon = 1").count() <= 2 * (DAYS // 7 + 1)


def test_window_sweep_of_a_year_matches_refits(spark, year):
    path, rows = year
    first, last = rows["hour"].min(), rows["hour"].max()
    start = first + 24 * 365
    # Weeks count from the start's own date, whose noon has passed by then.
    origins = [o for o in range(start // 24 * 24 + 12, last + 1, 24 * 7) if o >= start]
    got = PM.window_size_sweep(spark, path).where("horizon in (1, 38)").collect()
    assert len(got) == 8 and len(origins) >= 4
    for r in got:
        n, rmse = metrics_of(rows, r.horizon, [(o - 24 * r.window_days, o, o, o + 24 * 30) for o in origins])
        assert r.n == n and r.rmse == pytest.approx(rmse, rel=1e-6)
