"""Jobs that derive calendar, lag, rolling and target columns from the hourly panel.

Every job reads the panel from ``data_dir`` and returns one row per grid row of
each series (the gap-free hourly grid from its first to last timestamp), unless
stated otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.session import fresh_dir, work_dir
from gridcast.sources.sinks import stored, write_table
from gridcast.functions.timecols import DEFAULT_TZ
from gridcast.operators import calendar as C
from gridcast.operators import clean as CL
from gridcast.operators import features as FT
from gridcast.operators import grid as G
from gridcast.sources.tables import DRIVERS, MEASURES, PRICE, read_holidays, read_panel

KEYS = ["series_id"]


def _grid(spark: SparkSession, data_dir: str, cols, before=0, after=0, block=G.BLOCK) -> DataFrame:
    return G.hourly_grid(read_panel(spark, data_dir), KEYS, cols, before=before, after=after, block=block)


def calendar_fields(spark: SparkSession, data_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Local calendar fields (hour, Monday-0 weekday, day, month, quarter, year, ISO week) per (series, ts)."""
    return C.keyed_calendar(read_panel(spark, data_dir), KEYS, tz=tz)


def cyclical_encoding(spark: SparkSession, data_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Sine and cosine of local hour (24), month (12) and weekday (7) per (series, ts)."""
    rows = read_panel(spark, data_dir).select(*KEYS, "ts").distinct()
    return rows.select(*KEYS, "ts", *C.cyclical_columns("ts", tz))


def day_part_flags(spark: SparkSession, data_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Morning, afternoon, evening, night and weekend flags from local time per (series, ts)."""
    rows = read_panel(spark, data_dir).select(*KEYS, "ts").distinct()
    return rows.select(*KEYS, "ts", *C.day_part_columns("ts", tz))


def holiday_flags(spark: SparkSession, data_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Public-holiday flag of the local date, and the same flag one grid row later and earlier."""
    g = _grid(spark, data_dir, [PRICE], before=1, after=1)
    g = C.with_is_holiday(g, read_holidays(spark, data_dir), tz=tz)
    w = FT.bw(KEYS)
    out = g.select("*", *C.holiday_adjacency_row("is_holiday", w))
    return G.own_rows(out).select(*KEYS, "ts", *C.HOLIDAY_FLAGS)


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price at lags 1, 2, 3, 24, 48, 72, 168 hours and each driver at 1, 2, 3, 6, 12, 24, 48, 168 hours."""
    g = _grid(spark, data_dir, MEASURES, before=168)
    w = FT.bw(KEYS)
    cols = FT.lag_columns(PRICE, FT.PRICE_LAGS, w, prefix="price")
    for d in DRIVERS:
        cols.update(FT.lag_columns(d, FT.DRIVER_LAGS, w))
    return _own(g, cols)


def _own(g: DataFrame, cols: dict) -> DataFrame:
    """Adds the named window columns over the block grid and keeps each block's own rows."""
    return G.own_rows(g.select("*", *FT.named(cols))).select(*KEYS, "ts", *cols)


def lead_targets(spark: SparkSession, data_dir: str, horizon: int = FT.HORIZON) -> DataFrame:
    """Price 1 to 38 rows later as ``target_t{h}``."""
    g = _grid(spark, data_dir, [PRICE], after=horizon)
    return _own(g, FT.lead_columns(PRICE, horizon, FT.bw(KEYS)))


def horizon_aligned_lags(spark: SparkSession, data_dir: str, horizon: int = FT.HORIZON) -> DataFrame:
    """Per horizon h, price at lags {1, 2, 3, -h mod 24, 168 - h} as long rows."""
    g = _grid(spark, data_dir, [PRICE], before=168)
    return FT.horizon_aligned_lags(g, KEYS, PRICE, range(1, horizon + 1))


def current_price_and_diffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current price, differences over 1..168 hours and relative changes over 1, 24 and 168 hours."""
    g = _grid(spark, data_dir, [PRICE], before=168)
    w = FT.bw(KEYS)
    cols = {"current_price": F.col(PRICE)}
    cols.update(FT.difference_columns(PRICE, FT.DIFF_PERIODS, w))
    cols.update(FT.momentum_columns(PRICE, FT.MOMENTUM_PERIODS, w))
    return _own(g, cols)


def rolling_mean_std(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing mean and sample deviation of price over 3..168-hour windows (full windows only)."""
    g = _grid(spark, data_dir, [PRICE], before=168)
    return _own(g, FT.rolling_mean_std_columns(PRICE, FT.ROLLING_WINDOWS, FT.bw(KEYS)))


def rolling_volatility_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing deviation over mean, maximum, minimum and range of price over 24, 48 and 168 hours."""
    g = _grid(spark, data_dir, [PRICE], before=168)
    return _own(g, FT.volatility_extremes_columns(PRICE, FT.SHORT_WINDOWS, FT.bw(KEYS)))


def rolling_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing exact 25th and 75th percentiles of price over 24, 48 and 168 hours."""
    g = _grid(spark, data_dir, [PRICE], before=168)
    return _own(g, FT.rolling_quantile_columns(PRICE, FT.SHORT_WINDOWS, FT.bw(KEYS)))


def sma_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relative gap between the quarter-length and full-length trailing averages of price."""
    g = _grid(spark, data_dir, [PRICE], before=168)
    return _own(g, FT.sma_trend_columns(PRICE, FT.SHORT_WINDOWS, FT.bw(KEYS)))


def ewma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exponentially weighted average of price for spans 24, 48 and 168, over the whole history."""
    g = _grid(spark, data_dir, [PRICE])
    out = FT.ewma(g, KEYS, PRICE, FT.EWMA_SPANS, G.BLOCK)
    return out.select(*KEYS, "ts", *[f"trend_ema_{s}h" for s in FT.EWMA_SPANS])


def regularize_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every series gap-free on the hour between its first and last timestamp; inserted hours are NULL."""
    return G.regularize(read_panel(spark, data_dir), KEYS, MEASURES)


def forward_fill_limited(spark: SparkSession, data_dir: str, limit: int = 24) -> DataFrame:
    """Wind and solar forecasts carried forward over at most ``limit`` missing hours."""
    cols = ["wind_forecast", "solar_forecast"]
    g = _grid(spark, data_dir, cols, before=limit)
    return CL.forward_fill(g, KEYS, cols, limit).select(*KEYS, "ts", *cols)


def backward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every measure filled from the next present value of its series, without limit."""
    g = _grid(spark, data_dir, MEASURES)
    return CL.fill_from_neighbours(g, KEYS, MEASURES, forward=False, backward=True).select(*KEYS, "ts", *MEASURES)


def interpolate_linear_limited(spark: SparkSession, data_dir: str, limit: int = 24) -> DataFrame:
    """Straight-line fills between neighbours, filling only the first ``limit`` rows of each gap."""
    g = _grid(spark, data_dir, MEASURES)
    return CL.interpolate_linear(g, KEYS, MEASURES, limit).select(*KEYS, "ts", *MEASURES)


def mask_out_of_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values outside fixed physical ranges blanked; input rows kept as they are."""
    p = read_panel(spark, data_dir)
    return CL.mask_out_of_range(p, MEASURES).select(*KEYS, "ts", *MEASURES)


def mask_iqr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values outside per-series interquartile fences blanked."""
    p = read_panel(spark, data_dir)
    return CL.mask_iqr(p, KEYS, MEASURES).select(*KEYS, "ts", *MEASURES)


def clean_panel_outliers(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Range and fence outliers blanked on original values, then filled forward and backward.

    The cleaned panel and the removals per column and rule are written to ``panel`` and
    ``removals`` in ``out_dir``, by default a new folder of the work folder.
    """
    out_dir = out_dir or fresh_dir(spark, "cleaned-panel")
    work_dir(spark)
    panel = read_panel(spark, data_dir)
    fences = CL.quartile_fences(panel, KEYS, MEASURES).checkpoint()
    write_table(CL.outlier_counts(panel, KEYS, MEASURES, fences=fences).select(*REMOVALS), f"{out_dir}/removals")
    return stored(CL.remove_outliers(panel, KEYS, MEASURES, fences=fences), f"{out_dir}/panel", "panel")


REMOVALS = [*KEYS, "column", "n_values", "n_range", "n_iqr", "n_removed", "pct_removed"]


def outlier_removal_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series and measure, values removed by the range rule, the fence rule and either."""
    return CL.outlier_counts(read_panel(spark, data_dir), KEYS, MEASURES).select(*REMOVALS)


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel rows whose eight measures are all present and finite."""
    return CL.drop_incomplete(read_panel(spark, data_dir), MEASURES).select(*KEYS, "ts", *MEASURES)


def clip_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price floored at zero; NULL, NaN and infinities NULL."""
    p = read_panel(spark, data_dir).select(*KEYS, "ts", PRICE)
    return CL.clip_labels(p, PRICE)
