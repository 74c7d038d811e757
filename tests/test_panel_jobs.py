"""Panel jobs against pandas on two short made-up series with gaps, NaN, infinities and outliers."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from gridcast.plans import features as PF
from gridcast.plans import models as PM
from gridcast.plans import profile as PP

MEASURES = ["wind", "solar", "consumption", "coal", "wind_forecast", "solar_forecast", "consumption_forecast", "price_eur_per_mwh"]
PRICE = MEASURES[-1]
RANGES = {PRICE: (0, 300), "wind": (0, 6000), "solar": (0, 6000), "coal": (600, 700), "consumption": (0, 25000)}
ZONE = "Europe/Amsterdam"
HOLIDAY = dt.date(2024, 4, 1)


@pytest.fixture(scope="module")
def made(spark, tmp_path_factory) -> tuple[str, pd.DataFrame]:
    rng = np.random.default_rng(9)
    frames = []
    for s, n in (("a", 900), ("b", 760)):
        ts = pd.date_range("2024-03-12 21:00", periods=n, freq="h", tz="UTC")
        daily = np.sin(2 * np.pi * np.arange(n) / 24)
        values = {m: 1000 + 300 * daily + rng.normal(scale=50, size=n) for m in MEASURES}
        values["coal"], values[PRICE] = 650 + rng.normal(scale=2, size=n), 60 + 20 * daily + rng.normal(scale=6, size=n)
        f = pd.DataFrame({"series_id": s, "ts": ts} | values)
        for m in MEASURES:
            f.loc[rng.random(n) < 0.01, m] = rng.choice([np.nan, np.inf, 1e5, -400])
        f.loc[100:140, ["wind_forecast", PRICE]] = np.nan
        frames.append(f[rng.random(n) > 0.005].iloc[1:-1])
    panel = pd.concat(frames, ignore_index=True)
    path = str(tmp_path_factory.mktemp("panel"))
    rows = [(r[0], r[1].to_pydatetime(), *map(float, r[2:])) for r in panel.itertuples(index=False)]
    spark.createDataFrame(rows, ", ".join(["series_id string", "ts timestamp", *[f"{m} double" for m in MEASURES]])).write.parquet(f"{path}/market_panel.parquet")
    spark.createDataFrame([(HOLIDAY, "Easter Monday")], "holiday_date date, name string").write.parquet(f"{path}/public_holidays.parquet")
    return path, panel.replace([np.inf, -np.inf], np.nan)


def on_grid(f: pd.DataFrame) -> pd.DataFrame:
    return f.set_index("ts")[MEASURES].asfreq("h")


def local(ts: pd.Series | pd.DatetimeIndex) -> pd.DatetimeIndex:
    return pd.DatetimeIndex(ts).tz_convert(ZONE)


def fences(x: pd.Series, k: float) -> tuple[float, float]:
    q = x.quantile([0.25, 0.75]).to_numpy()
    return q[0] - k * (q[1] - q[0]), q[1] + k * (q[1] - q[0])


def outside(f: pd.DataFrame, m: str) -> tuple[pd.Series, pd.Series]:
    low, high = RANGES.get(m, (-np.inf, np.inf))
    below, above = fences(f[m], 3 if m in (PRICE, "coal") else 2.5)
    return (f[m] < low) | (f[m] > high), (f[m] < below) | (f[m] > above)


def cyclical(f):
    t = local(f["ts"])
    parts = {"hour": (t.hour, 24), "month": (t.month, 12), "day_of_week": (t.dayofweek, 7)}
    return pd.DataFrame({"ts": f["ts"]} | {f"{n}_{w}": fn(2 * np.pi * v / k) for n, (v, k) in parts.items() for w, fn in (("sin", np.sin), ("cos", np.cos))})


def price_windows(f):
    x = on_grid(f)[PRICE]
    out = {"current_price": x}
    out |= {f"price_diff_{k}h": x - x.shift(k) for k in (1, 24, 168)} | {f"price_momentum_{k}h": x / x.shift(k) - 1 for k in (1, 24, 168)}
    for n in (24, 48, 168):
        w = x.rolling(n)
        out |= {f"rolling_mean_{n}h": w.mean(), f"rolling_std_{n}h": w.std(), f"volatility_{n}h": w.std() / w.mean()}
        out |= {f"price_max_{n}h": w.max(), f"price_min_{n}h": w.min(), f"range_{n}h": w.max() - w.min()}
        out |= {f"price_quantile_{round(100 * q)}_{n}h": w.quantile(q) for q in (0.25, 0.75)}
        out |= {f"trend_sma_{n}h": x.rolling(n // 4).mean() / w.mean() - 1, f"trend_ema_{n}h": x.ewm(span=n, ignore_na=False).mean()}
    return pd.DataFrame(out).reset_index()


def holidays(f):
    grid = on_grid(f)
    day = pd.Series(local(grid.index).date == HOLIDAY, grid.index)
    return pd.DataFrame({"is_holiday": day, "is_day_before_holiday": day.shift(-1, fill_value=False), "is_day_after_holiday": day.shift(1, fill_value=False)}).reset_index()


def aligned_lags(f):
    x = on_grid(f)[PRICE]
    parts = [pd.DataFrame({"horizon": h, "lag": k, "value": x.shift(k)}) for h in range(1, 39) for k in {1, 2, 3, -h % 24, 168 - h} - {0}]
    return pd.concat(parts).reset_index()


def cleaned(f):
    out = f[["ts"]].copy()
    for m in MEASURES:
        by_range, by_fence = outside(f, m)
        out[m] = f[m].mask(by_range | by_fence).ffill().bfill()
    return out


def removals(f):
    rows = []
    for m in MEASURES:
        by_range, by_fence = outside(f, m)
        n, gone = f[m].notna().sum(), (by_range | by_fence).sum()
        rows.append((m, n, by_range.sum(), by_fence.sum(), gone, 100 * gone / n))
    return pd.DataFrame(rows, columns=["column", "n_values", "n_range", "n_iqr", "n_removed", "pct_removed"])


def moments(f):
    x = f[MEASURES]
    return pd.DataFrame(
        {"n": x.count(), "mean": x.mean(), "median": x.median(), "std_pop": x.std(ddof=0), "range": x.max() - x.min(), "skewness": x.skew(), "kurtosis": x.kurt()}
    ).rename_axis("column").reset_index()


def price_histogram(f):
    x = f[PRICE].dropna()
    count, edge = np.histogram(x, int(len(x) ** 0.5))
    return pd.DataFrame({"bin": range(len(count)), "lo": edge[:-1], "hi": edge[1:], "count": count})


def outliers(f):
    rows = []
    for m in MEASURES:
        low, high = fences(f[m], 1.5)
        found = f[m][(f[m] < low) | (f[m] > high)]
        rows.append((m, f[m].count(), low, high, len(found), tuple(found[:5])))
    return pd.DataFrame(rows, columns=["column", "n", "lower", "upper", "n_outliers", "first_outliers"])


def box_stats(f):
    f = f.dropna(subset=[PRICE])
    t = local(f["ts"])
    rows = []
    for name, group in {"hour": t.hour, "day_of_week": t.dayofweek, "month": t.month, "all": np.zeros(len(f), int)}.items():
        for g, x in f[PRICE].groupby(np.asarray(group)):
            low, high = fences(x, 1.5)
            rows.append((name, g, len(x), x.median(), x[x >= low].min(), x[x <= high].max(), ((x < low) | (x > high)).sum()))
    return pd.DataFrame(rows, columns=["grouping", "group", "n", "median", "whisker_low", "whisker_high", "n_outliers"])


def autocorrelations(f):
    x = f[PRICE].dropna().to_numpy()
    e = x - x.mean()
    return pd.DataFrame({"lag": range(101), "acf": [e[: len(e) - k] @ e[k:] / (e @ e) for k in range(101)]})


def slice_correlations(f):
    x = f[PRICE].dropna().to_numpy()
    return pd.DataFrame({"lag": range(1, 51), "corr": [np.corrcoef(x[:-k], x[k:])[0, 1] for k in range(1, 51)]})


def box_test(f):
    n, r = f[PRICE].count(), autocorrelations(f)["acf"].to_numpy()
    return pd.DataFrame({"lag": range(1, 21), "q_stat": [n * (n + 2) * sum(r[k] ** 2 / (n - k) for k in range(1, m + 1)) for m in range(1, 21)]})


def level_test(f):
    x = f[PRICE].dropna().to_numpy()
    e, n = x - x.mean(), len(x)
    s2 = (e @ e + 2 * sum((1 - k / 25) * (e[k:] @ e[:-k]) for k in range(1, 25))) / n
    return pd.DataFrame({"n": [n], "kpss_stat": [np.sum(np.cumsum(e) ** 2) / (n * n * s2)]})


def driver_correlations(f):
    g = on_grid(f)
    rows = [(d, k, (both := pd.concat([g[PRICE], g[d].shift(k)], axis=1).dropna()).shape[0], both.corr().iloc[0, 1]) for d in MEASURES[:-1] for k in (1, 24, 48, 168)]
    return pd.DataFrame(rows, columns=["driver", "lag", "n", "corr"])


def scaled(robust: bool):
    def of(f):
        g = on_grid(f)
        train = g[g.index < g.index[-1] - pd.Timedelta(days=30)]
        q = train.quantile([0.25, 0.5, 0.75])
        middle, width = (q.loc[0.5], q.loc[0.75] - q.loc[0.25]) if robust else (train.mean(), train.std(ddof=0))
        return ((g - middle) / width).reset_index()

    return of


def fraction(f):
    return pd.DataFrame({"ts": f["ts"], "split": np.where(np.arange(1, len(f) + 1) <= int(0.8 * len(f)), "train", "validate")})


def both_sets(f):
    cut = f["ts"].max() - pd.Timedelta(days=30)
    return pd.concat([f[["ts"]][f["ts"] <= cut].assign(split="train"), f[["ts"]][f["ts"] >= cut].assign(split="test")])


#: Job, how pandas computes one series, and the key columns beside series_id.
JOBS = {
    "cyclical_encoding": (PF.cyclical_encoding, cyclical, ["ts"]),
    "current_price_and_diffs": (PF.current_price_and_diffs, price_windows, ["ts"]),
    "rolling_mean_std": (PF.rolling_mean_std, price_windows, ["ts"]),
    "rolling_volatility_extremes": (PF.rolling_volatility_extremes, price_windows, ["ts"]),
    "rolling_quantiles": (PF.rolling_quantiles, price_windows, ["ts"]),
    "sma_trend": (PF.sma_trend, price_windows, ["ts"]),
    "ewma": (PF.ewma, price_windows, ["ts"]),
    "holiday_flags": (PF.holiday_flags, holidays, ["ts"]),
    "horizon_aligned_lags": (PF.horizon_aligned_lags, aligned_lags, ["ts", "horizon", "lag"]),
    "forward_fill_limited": (PF.forward_fill_limited, lambda f: on_grid(f)[["wind_forecast", "solar_forecast"]].ffill(limit=24).reset_index(), ["ts"]),
    "backward_fill": (PF.backward_fill, lambda f: on_grid(f).bfill().reset_index(), ["ts"]),
    "clean_panel_outliers": (PF.clean_panel_outliers, cleaned, ["ts"]),
    "outlier_removal_counts": (PF.outlier_removal_counts, removals, ["column"]),
    "distribution_moments": (PP.distribution_moments, moments, ["column"]),
    "histogram": (PP.histogram, price_histogram, ["bin"]),
    "outlier_report": (PP.outlier_report, outliers, ["column"]),
    "seasonal_box_stats": (PP.seasonal_box_stats, box_stats, ["grouping", "group"]),
    "lagged_correlations": (PP.lagged_correlations, driver_correlations, ["driver", "lag"]),
    "acf": (PP.acf, autocorrelations, ["lag"]),
    "pearson_acf": (PP.pearson_acf, slice_correlations, ["lag"]),
    "ljung_box": (PP.ljung_box, box_test, ["lag"]),
    "kpss_test": (PP.kpss_test, level_test, []),
    "standard_scale": (PM.standard_scale, scaled(robust=False), ["ts"]),
    "robust_scale": (PM.robust_scale, scaled(robust=True), ["ts"]),
    "time_split": (PM.time_split, both_sets, ["ts", "split"]),
    "fraction_split": (PM.fraction_split, fraction, ["ts"]),
}


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_pandas(spark, made, name):
    path, panel = made
    job, plain, keys = JOBS[name]
    want = pd.concat([plain(f.reset_index(drop=True)).assign(series_id=s) for s, f in panel.groupby("series_id")])
    got = job(spark, path).toPandas()
    if "ts" in got:
        got["ts"] = got["ts"].dt.tz_localize("UTC")
    keys = ["series_id", *keys]
    compared = [c for c in got.columns if c in want.columns and c not in keys]
    assert compared or name == "time_split"
    got, want = (f.set_index(keys)[compared].sort_index() for f in (got, want))
    assert got.index.is_unique and got.index.tolist() == want.index.tolist()
    for c in compared:
        if want[c].dtype == float:
            np.testing.assert_allclose(got[c].astype(float), want[c], rtol=1e-7, atol=1e-7, err_msg=c)
        else:
            assert [tuple(v) if isinstance(v, (list, np.ndarray)) else v for v in got[c]] == want[c].tolist(), c
