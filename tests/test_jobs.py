"""Jobs on small made-up tables against plain computations: missing prices, stops, stored results and zones."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridcast.operators import evaluate, grid, profile
from gridcast.plans import models
from gridcast.sources.tables import read_panel

UTC = dt.timezone.utc
START = dt.datetime(2024, 2, 1, tzinfo=UTC)


def panel(spark, folder, prices: dict[str, list]) -> str:
    rows = [(s, START + dt.timedelta(hours=h), *[1.0] * 7, p) for s, own in prices.items() for h, p in enumerate(own)]
    names = "wind solar consumption coal wind_forecast solar_forecast consumption_forecast price_eur_per_mwh".split()
    spark.createDataFrame(rows, "series_id string, ts timestamp, " + ", ".join(f"{n} double" for n in names)).write.parquet(f"{folder}/market_panel.parquet")
    return str(folder)


def test_ar_forecasts_start_from_the_last_present_prices(spark, tmp_path):
    rng = np.random.default_rng(1)
    x = (50 + 10 * np.sin(np.arange(60 * 24) / 4) + rng.normal(size=60 * 24)).tolist()
    for gap in (100, 700, 1000, 1001, 1200):
        x[gap] = None
    data = panel(spark, tmp_path, {"a": x})
    got = models.ar_forecast_rows(read_panel(spark, data), order=3, fallback=2, horizon=4).toPandas()
    cut = len(x) - 1 - 30 * 24
    present = [(h, v) for h, v in enumerate(x) if v is not None]
    fit = [(present[i][1], [present[i - k][1] for k in (1, 2, 3)]) for i in range(3, len(present)) if present[i][0] < cut]
    coef = np.linalg.lstsq(np.array([[1, *lags] for _, lags in fit]), np.array([y for y, _ in fit]), rcond=None)[0]
    origins = [h for h in range(cut, len(x)) if h % 24 == 12]
    assert got["origin"].nunique() == len(origins)
    for h in origins:
        past = [v for k, v in present if k < h][-3:]
        for _ in range(4):
            past.append(coef @ [1, past[-1], past[-2], past[-3]])
        when = START + dt.timedelta(hours=h)
        own = got[got["origin"] == np.datetime64(when.replace(tzinfo=None))].sort_values("horizon")
        assert np.allclose(own["predicted"], past[3:], rtol=1e-6)


def test_every_series_has_a_row_in_change_reports(spark):
    rows = [("a", START + dt.timedelta(hours=h), float(h)) for h in range(72)] + [("b", START, None)]
    df = spark.createDataFrame(rows, "series_id string, ts timestamp, x double")
    for report, count in ((profile.daily_changes, "n_changes"), (profile.distinct_levels, "n_distinct")):
        assert {r.series_id: r[count] > 0 for r in report(df, ["series_id"], "x").collect()} == {"a": True, "b": False}


@pytest.mark.parametrize("zone", ["UTC", "Europe/Amsterdam"])
def test_folds_do_not_depend_on_the_session_zone(spark, zone):
    rows = [("a", START + dt.timedelta(days=d)) for d in range(90)]
    df = spark.createDataFrame(rows, "series_id string, ts timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        folds = evaluate.rolling_folds(df, ["series_id"], window_days=60, step_days=7, test_days=7)
        got = [tuple(r) for r in folds.select("fold", F.unix_seconds("train_end"), F.unix_seconds("test_end")).orderBy("fold").collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    first = int(START.timestamp())
    assert got == [(i, first + (60 + 7 * i) * 86400, first + (67 + 7 * i) * 86400) for i in range(4)]


def test_next_values_are_found_without_going_through_all_later_rows(spark):
    blocks = [("a", 0, True, 0, None), ("a", 0, True, 1, 5.0), ("a", 0, True, 2, None), ("a", 1, True, 3, None), ("a", 1, True, 4, None), ("a", 2, True, 5, 7.0), ("a", 2, True, 6, None), (None, 0, True, 1, None), (None, 0, True, 2, 3.0), ("b", 0, True, 0, None)]
    found = grid.neighbours(spark.createDataFrame(blocks, "series_id string, _blk long, _own boolean, _h long, x double"), ["series_id"], ["x"])
    nearest = {(r.series_id, r._h): (r._pi_x, r._ni_x, r._nv_x) for r in found.collect()}
    later = {("a", 0): (None, 1, 5.0), ("a", 1): (1, 1, 5.0), ("a", 2): (1, 5, 7.0), ("a", 3): (1, 5, 7.0), ("a", 4): (1, 5, 7.0), ("a", 5): (5, 5, 7.0), ("a", 6): (5, None, None)}
    assert nearest == later | {(None, 1): (None, 2, 3.0), (None, 2): (2, 2, 3.0), ("b", 0): (None, None, None)}
    rows = next(line for line in found._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Window" in line and "_lp_x" in line)
    assert "unboundedfollowing" not in rows
