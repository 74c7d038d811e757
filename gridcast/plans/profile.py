"""Profiling and diagnostics jobs over the hourly panel.

Each job reads the panel (and the holiday calendar where needed) from
``data_dir`` and returns a tidy table with one row per series and statistic
group. "Present values" are finite values: NULL, NaN and infinities are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.session import fresh_dir
from gridcast.sources.sinks import write_profile_json
from gridcast.functions.timecols import DEFAULT_TZ
from gridcast.operators import calendar as C
from gridcast.operators import diagnostics as D
from gridcast.operators import features as FT
from gridcast.operators import grid as G
from gridcast.operators import profile as PR
from gridcast.operators.ranking import top_k
from gridcast.sources.tables import DRIVERS, MEASURES, PRICE, read_holidays, read_panel

KEYS = ["series_id"]
FEED_PAIRS = [("wind", "wind_forecast"), ("solar", "solar_forecast"), ("consumption", "consumption_forecast")]


def _price_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.present_sequence(read_panel(spark, data_dir), KEYS, PRICE)


def first_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` earliest panel rows of each series, as stored."""
    panel = read_panel(spark, data_dir)
    return top_k(panel, KEYS, [F.col("ts")], n).select(*panel.columns)


def describe_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample deviation, minimum, quartiles and maximum of each measure per series."""
    return PR.describe(read_panel(spark, data_dir), KEYS, MEASURES)


def distribution_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, median, population deviation, range, skewness and excess kurtosis of each measure."""
    return PR.distribution_moments(read_panel(spark, data_dir), KEYS, MEASURES)


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-width histogram of price per series with floor(sqrt(n)) bins."""
    return PR.histogram_bins(read_panel(spark, data_dir), KEYS, PRICE)


def missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing (NULL or NaN) and infinite counts per measure, ranked by missing count."""
    return PR.missing_report(read_panel(spark, data_dir), KEYS, MEASURES)


def missing_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Instants at which each measure is missing, including hours absent from the panel."""
    return PR.missing_timestamps(read_panel(spark, data_dir), KEYS, MEASURES)


def outlier_report(spark: SparkSession, data_dir: str, k: float = 1.5) -> DataFrame:
    """Tukey-fence outlier counts per measure with the first five outliers in time order."""
    return PR.tukey_outliers(read_panel(spark, data_dir), KEYS, MEASURES, k=k)


def seasonal_box_stats(spark: SparkSession, data_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Box-plot statistics of price by local hour, weekday, month and overall."""
    return PR.seasonal_box_stats(read_panel(spark, data_dir), KEYS, PRICE, tz=tz)


def monthly_means(spark: SparkSession, data_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Mean price per local month number, pooling years."""
    return PR.monthly_means(read_panel(spark, data_dir), KEYS, PRICE, tz=tz)


def daily_volatility(spark: SparkSession, data_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Sample deviation of price per local day."""
    return PR.daily_volatility(read_panel(spark, data_dir), KEYS, PRICE, tz=tz)


def daily_volatility_summary(spark: SparkSession, data_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Summary statistics of the daily price deviations per series."""
    return PR.describe_one(daily_volatility(spark, data_dir, tz), KEYS, "std")


def daily_changes(spark: SparkSession, data_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Day-to-day changes of the daily mean price: count, mean, deviation, largest rise and fall with dates."""
    return PR.daily_changes(read_panel(spark, data_dir), KEYS, PRICE, tz=tz)


def recent_hourly_profile(spark: SparkSession, data_dir: str, days: int = 30, tz: str = DEFAULT_TZ) -> DataFrame:
    """Mean price by local hour over the last ``days`` days of each series."""
    return PR.recent_hourly_profile(read_panel(spark, data_dir), KEYS, PRICE, days=days, tz=tz)


def distinct_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct coal levels, their range and the first ten steps between them."""
    return PR.distinct_levels(read_panel(spark, data_dir), KEYS, "coal")


def nonzero_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary of non-zero hour-to-hour changes of coal output on the hourly grid."""
    g = G.hourly_grid(read_panel(spark, data_dir), KEYS, ["coal"], before=1)
    return PR.nonzero_changes(g, KEYS, "coal")


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every ordered pair of measures per series."""
    return PR.correlation_matrix(read_panel(spark, data_dir), KEYS, MEASURES)


def lagged_correlations(spark: SparkSession, data_dir: str, lags=(1, 24, 48, 168)) -> DataFrame:
    """Correlation of price with each driver 1, 24, 48 and 168 hours earlier."""
    g = G.hourly_grid(read_panel(spark, data_dir), KEYS, MEASURES, before=max(lags))
    return PR.lagged_correlations(g, KEYS, PRICE, DRIVERS, list(lags))


def feed_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of the wind, solar and consumption forecast feeds against their actuals."""
    return PR.feed_accuracy(read_panel(spark, data_dir), KEYS, FEED_PAIRS)


def top_values(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ten most frequent coal values per series."""
    return PR.top_values(read_panel(spark, data_dir), KEYS, "coal", n)


def resample_daily_mean(spark: SparkSession, data_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Daily means of every measure per local date, every date from first to last."""
    return PR.resample_daily_mean(read_panel(spark, data_dir), KEYS, MEASURES, tz=tz)


def rank_correlations(spark: SparkSession, data_dir: str, n: int = 10, tz: str = DEFAULT_TZ) -> DataFrame:
    """Measures, calendar and holiday columns ranked by signed correlation with the next-hour price."""
    g = G.hourly_grid(read_panel(spark, data_dir), KEYS, MEASURES, before=1, after=1)
    g = C.with_is_holiday(g, read_holidays(spark, data_dir), tz=tz)
    w = FT.bw(KEYS)
    time_cols = C.calendar_columns("ts", tz) + C.cyclical_columns("ts", tz) + C.day_part_columns("ts", tz)
    x = g.select(
        "*",
        F.lead(PRICE, 1).over(w).alias("target_t1"),
        *C.holiday_adjacency_row("is_holiday", w),
        *time_cols,
    )
    x = G.own_rows(x)
    groups = {
        "base": MEASURES,
        "time": C.CALENDAR_FIELDS + C.CYCLICAL_FIELDS + C.DAY_PART_FLAGS,
        "calendar": C.HOLIDAY_FLAGS,
    }
    return PR.rank_correlations(x, KEYS, "target_t1", groups, n)


def acf(spark: SparkSession, data_dir: str, nlags: int = 100) -> DataFrame:
    """Autocorrelation of present prices up to ``nlags`` lags."""
    return D.acf(_price_sequence(spark, data_dir), KEYS, nlags).drop("n")


def pearson_acf(spark: SparkSession, data_dir: str, nlags: int = 50) -> DataFrame:
    """Pearson correlation of present prices with their own earlier values, lags 1 to ``nlags``."""
    return D.pearson_acf(_price_sequence(spark, data_dir), KEYS, nlags)


def ljung_box(spark: SparkSession, data_dir: str, max_lag: int = 20) -> DataFrame:
    """Ljung-Box statistic and chi-square p-value of present prices for lags 1 to ``max_lag``."""
    r = D.acf(_price_sequence(spark, data_dir), KEYS, max_lag)
    return D.ljung_box(r, KEYS, max_lag)


def kpss_test(spark: SparkSession, data_dir: str, nlags: int = 24) -> DataFrame:
    """Level KPSS stationarity statistic of present prices with interpolated p-value."""
    return D.kpss(_price_sequence(spark, data_dir), KEYS, nlags)


def adf_test(spark: SparkSession, data_dir: str, maxlag: int | None = None) -> DataFrame:
    """Augmented Dickey-Fuller test of present prices with the lag count chosen by AIC."""
    return D.adf_test(_price_sequence(spark, data_dir), KEYS, maxlag)


def spline_response(spark: SparkSession, data_dir: str, knots: int = 10, grid: int = 50) -> DataFrame:
    """Penalised spline curve of price on each driver per series, with a 95% band, R-squared and effective
    degrees of freedom; one row per series, driver and grid point."""
    from gridcast.operators import splines as SP

    panel = read_panel(spark, data_dir)
    long = panel.select(*KEYS, F.col(PRICE).alias("price"), F.inline(F.array(*[F.struct(F.lit(d).alias("driver"), F.col(d).alias("value")) for d in DRIVERS])))
    return SP.spline_response(long, [*KEYS, "driver"], "value", "price", knots=knots, grid=grid)


def ks_normality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kolmogorov-Smirnov distance of present prices to a fitted normal, with asymptotic p-value."""
    return D.ks_normality(_price_sequence(spark, data_dir), KEYS)


def qq_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normal Q-Q points of present prices with the least-squares line."""
    return D.qq_points(_price_sequence(spark, data_dir), KEYS)


def shapiro_wilk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shapiro-Wilk W and p-value of present prices per series."""
    return D.shapiro_wilk(_price_sequence(spark, data_dir), KEYS)


def seasonal_decompose(spark: SparkSession, data_dir: str, period: int = 30, tz: str = DEFAULT_TZ) -> DataFrame:
    """Additive decomposition of daily mean price into trend, seasonal and residual parts."""
    daily = PR.daily_means(read_panel(spark, data_dir), KEYS, PRICE, tz=tz)
    return D.seasonal_decompose(daily, KEYS, period)


def price_distribution_report(spark: SparkSession, data_dir: str, bins: int = 50, out_dir: str | None = None) -> DataFrame:
    """Per series: price moments, normality distance and a 50-bin histogram as arrays.

    Written as one JSON document per series to ``out_dir`` or a new folder of the work folder.
    """
    panel = read_panel(spark, data_dir)
    seq = G.present_sequence(panel, KEYS, PRICE)
    moments = seq.groupBy(*KEYS).agg(*PR.moment_columns(F.col("x")))
    ks = D.ks_normality(seq, KEYS).select(*KEYS, "ks_statistic")
    h = PR.histogram_bins(panel, KEYS, PRICE, bins=bins)
    hist = h.groupBy(*KEYS).agg(F.array_sort(F.collect_list(F.struct("bin", "lo", "hi", "count"))).alias("_b"))
    hist = hist.select(
        *KEYS,
        F.concat(F.transform("_b", lambda e: e["lo"]), F.array(F.element_at("_b", -1)["hi"])).alias("bin_edges"),
        F.transform("_b", lambda e: e["count"]).alias("bin_counts"),
    )
    report = moments.join(ks, KEYS, "left").join(hist, KEYS, "left").select(
        *KEYS, "n", "mean", "median", "std_pop", "skewness", "kurtosis", "ks_statistic", "bin_edges", "bin_counts"
    )
    path = out_dir or fresh_dir(spark, "price-distribution")
    write_profile_json(report, path)
    return spark.read.schema(report.schema).json(path)
