"""Feature tables at the forecast origin, shared by the model and backtest jobs.

Every series is put on its gap-free hourly grid (NaN and infinities NULL) and
split at a cut, by default 30 days before its last timestamp: origins before
the cut train, the others test. Column names follow the feature naming used
throughout: ``{measure}_lag_{k}h``, ``rolling_{mean,std}_{n}h``,
``price_diff_{k}h``, ``target_t{h}`` and so on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.functions.numeric import finite
from gridcast.functions.timecols import DEFAULT_TZ, shift
from gridcast.operators import calendar as C
from gridcast.operators import clean as CL
from gridcast.operators import features as FT
from gridcast.operators import grid as G
from gridcast.sources.tables import DRIVERS, MEASURES, PRICE, read_holidays, read_panel

KEYS = ["series_id"]
CALENDAR_INPUTS = ["hour_sin", "hour_cos", "month_sin", "month_cos", "day_of_week_sin", "day_of_week_cos", "is_weekend", "is_holiday"]
HORIZONS = list(range(1, FT.HORIZON + 1))


def with_split(df: DataFrame, panel: DataFrame, days_before_end: int = 30, cut: str | None = None) -> DataFrame:
    """Adds ``split``: 'train' for origins before the cut, else 'test'."""
    if cut is not None:
        c = F.lit(cut).cast("timestamp")
        return df.withColumn("split", F.when(F.col("ts") < c, "train").otherwise("test"))
    last = panel.groupBy(*KEYS).agg(F.max("ts").alias("_last"))
    x = df.join(last, KEYS).withColumn("_cut", shift("_last", days=-days_before_end))
    return x.withColumn("split", F.when(F.col("ts") < F.col("_cut"), "train").otherwise("test")).drop("_last", "_cut")


def origin_features(
    spark: SparkSession, data_dir: str, tz: str = DEFAULT_TZ, days_before_end: int = 30, cut: str | None = None, source: str = "market_panel"
) -> DataFrame:
    """Per grid row: calendar inputs as 0/1 doubles, day parts, every price lag
    needed by the horizon-aligned sets, and ``target_t1..38``; with ``split``. ``source`` names the panel."""
    panel = read_panel(spark, data_dir, source)
    g = G.hourly_grid(panel, KEYS, [PRICE], before=168, after=FT.HORIZON)
    g = C.with_is_holiday(g, read_holidays(spark, data_dir), tz=tz)
    w = FT.bw(KEYS)
    lags = sorted({k for _, k in FT.horizon_lag_pairs(HORIZONS)})
    cols = {c: v for c, v in zip(["hour_sin", "hour_cos", "month_sin", "month_cos", "day_of_week_sin", "day_of_week_cos"], C.cyclical_columns("ts", tz))}
    parts = dict(zip(C.DAY_PART_FLAGS, C.day_part_columns("ts", tz)))
    cols["is_weekend"] = parts["is_weekend"].cast("double")
    cols["is_holiday"] = F.col("is_holiday").cast("double")
    cols["is_morning"] = parts["is_morning"].cast("double")
    cols["is_evening"] = parts["is_evening"].cast("double")
    cols[PRICE] = F.col(PRICE)
    cols.update({f"lag{k}": F.lag(PRICE, k).over(w) for k in lags})
    cols.update(FT.lead_columns(PRICE, FT.HORIZON, w))
    own = G.own_rows(g.select(*KEYS, "_blk", "_own", "ts", *FT.named(cols)))
    return with_split(own.drop("_blk", "_own"), panel, days_before_end, cut)


def lag_slots(h: int) -> dict[str, Column]:
    """The horizon-aligned lags of horizon ``h`` in five fixed slots; a lag that
    repeats an earlier one (or is zero) becomes a zero column, which the
    minimum-norm fit gives a zero coefficient."""
    k4 = (-h) % 24
    return {
        "lag_s1": F.col("lag1"),
        "lag_s2": F.col("lag2"),
        "lag_s3": F.col("lag3"),
        "lag_s4": F.col(f"lag{k4}") if k4 > 3 else F.lit(0.0),
        "lag_s5": F.col(f"lag{168 - h}"),
    }


def lag_slot_names(h: int) -> list[str | None]:
    k4 = (-h) % 24
    return ["price_lag_1h", "price_lag_2h", "price_lag_3h", f"price_lag_{k4}h" if k4 > 3 else None, f"price_lag_{168 - h}h"]


def multivariate_table(
    spark: SparkSession, data_dir: str, tz: str = DEFAULT_TZ, drop_incomplete: bool = True, panel: DataFrame | None = None, clean: bool = True
) -> DataFrame:
    """The multi-driver feature table: calendar fields and flags, the eight
    measures, price lags 1..168, driver lags at 1, 2, 3, 6, 12, 24, 48, 168,
    rolling price means and deviations, price differences, ``current_price`` and
    38 targets (313 columns besides the key and ts). Rows with any missing or
    non-finite value are dropped when ``drop_incomplete``. ``panel`` replaces the
    stored one. Without ``clean``, copied values keep NaN and infinities; values
    computed from such a price are NULL either way."""
    panel = read_panel(spark, data_dir) if panel is None else panel
    g = G.hourly_grid(panel, KEYS, MEASURES, before=168, after=FT.HORIZON, clean=clean).withColumn("_usable_price", finite(PRICE))
    g = C.with_is_holiday(g, read_holidays(spark, data_dir), tz=tz)
    w = FT.bw(KEYS)
    cols: dict[str, Column] = {}
    cols.update(dict(zip(C.CALENDAR_FIELDS, C.calendar_columns("ts", tz))))
    cols.update(dict(zip(C.CYCLICAL_FIELDS, C.cyclical_columns("ts", tz))))
    cols.update(dict(zip(C.DAY_PART_FLAGS, C.day_part_columns("ts", tz))))
    adj = C.holiday_adjacency_row("is_holiday", w)
    cols["is_holiday"] = F.col("is_holiday")
    cols["is_day_before_holiday"] = adj[0]
    cols["is_day_after_holiday"] = adj[1]
    cols.update({m: F.col(m) for m in MEASURES})
    cols.update(FT.lag_columns(PRICE, range(1, 169), w))
    for d in DRIVERS:
        cols.update(FT.lag_columns(d, FT.DRIVER_LAGS, w))
    cols.update(FT.rolling_mean_std_columns("_usable_price", FT.ROLLING_WINDOWS, w))
    cols.update(FT.difference_columns("_usable_price", FT.DIFF_PERIODS, w))
    cols["current_price"] = F.col(PRICE)
    cols.update(FT.lead_columns(PRICE, FT.HORIZON, w))
    out = G.own_rows(g.select(*KEYS, "_blk", "_own", "ts", *FT.named(cols))).select(*KEYS, "ts", *cols)
    if drop_incomplete:
        out = CL.drop_incomplete(out, [c for c in cols if c not in C.DAY_PART_FLAGS + C.HOLIDAY_FLAGS])
    return out


def univariate_table(spark: SparkSession, data_dir: str, tz: str = DEFAULT_TZ, drop_incomplete: bool = True) -> DataFrame:
    """The price-only feature table (111 columns besides the key and ts):
    calendar fields and flags, seven price lags, rolling means and deviations,
    differences and momentum, volatility, extremes, quartiles, SMA and EWMA
    trends, ``current_price`` and 38 targets."""
    panel = read_panel(spark, data_dir)
    g = G.hourly_grid(panel, KEYS, [PRICE], before=168, after=FT.HORIZON)
    g = C.with_is_holiday(g, read_holidays(spark, data_dir), tz=tz)
    w = FT.bw(KEYS)
    cols: dict[str, Column] = {}
    cols.update(dict(zip(C.CALENDAR_FIELDS, C.calendar_columns("ts", tz))))
    cols.update(dict(zip(C.CYCLICAL_FIELDS, C.cyclical_columns("ts", tz))))
    cols.update(dict(zip(C.DAY_PART_FLAGS, C.day_part_columns("ts", tz))))
    adj = C.holiday_adjacency_row("is_holiday", w)
    cols["is_holiday"] = F.col("is_holiday")
    cols["is_day_before_holiday"] = adj[0]
    cols["is_day_after_holiday"] = adj[1]
    cols.update(FT.lag_columns(PRICE, FT.PRICE_LAGS, w, prefix="price"))
    cols.update(FT.rolling_mean_std_columns(PRICE, FT.ROLLING_WINDOWS, w))
    cols.update(FT.difference_columns(PRICE, FT.UNIVARIATE_DIFFS, w))
    cols.update(FT.momentum_columns(PRICE, FT.MOMENTUM_PERIODS, w))
    cols.update(FT.volatility_extremes_columns(PRICE, FT.SHORT_WINDOWS, w))
    cols.update(FT.rolling_quantile_columns(PRICE, FT.SHORT_WINDOWS, w))
    cols.update(FT.sma_trend_columns(PRICE, FT.SHORT_WINDOWS, w))
    cols["current_price"] = F.col(PRICE)
    cols.update(FT.lead_columns(PRICE, FT.HORIZON, w))
    sel = G.own_rows(g.select(*KEYS, "_blk", "_own", "ts", *FT.named(cols)))
    ema = FT.ewma(g, KEYS, PRICE, FT.EWMA_SPANS, G.BLOCK).select(*KEYS, "ts", *[f"trend_ema_{s}h" for s in FT.EWMA_SPANS])
    out = sel.select(*KEYS, "ts", *cols).join(ema, [*KEYS, "ts"])
    ordered = [*KEYS, "ts"] + [c for c in cols if not c.startswith("target_t")] + [f"trend_ema_{s}h" for s in FT.EWMA_SPANS] + [
        c for c in cols if c.startswith("target_t")
    ]
    out = out.select(*ordered)
    if drop_incomplete:
        out = CL.drop_incomplete(out, [c for c in ordered[2:] if c not in C.DAY_PART_FLAGS + C.HOLIDAY_FLAGS])
    return out


def feature_columns(table: DataFrame) -> list[str]:
    """Feature names of a feature table: everything but keys, ts, split and targets."""
    return [c for c in table.columns if c not in (*KEYS, "ts", "split") and not c.startswith("target_t")]


FEATURE_SETS = ["all", "price_only", "no_weather", "weather_only", "no_forecasts", "no_current_price"]


def in_feature_set(name: str, feature: str) -> bool:
    """Membership of a feature in a named set, by substrings of its name."""
    if name == "all":
        return True
    if name == "price_only":
        return not any(s in feature for s in ("wind", "solar", "coal", "consumption", "load"))
    if name == "no_weather":
        return not any(s in feature for s in ("wind", "solar"))
    if name == "weather_only":
        return any(s in feature for s in ("wind", "solar", "hour", "day", "month", "holiday"))
    if name == "no_forecasts":
        return "forecast" not in feature
    if name == "no_current_price":
        return feature != "current_price"
    raise ValueError(f"unknown feature set {name}")
