"""Splits, folds, forecast origins, accuracy metrics and forecast reshaping.

Counting rows inside many overlapping time ranges (fold windows, origin
histories) uses cumulative counts on the hourly grid: the count in ``[a, b)``
is a difference of two lookups, so rows are never copied into every range
they fall in.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.functions.numeric import is_present
from gridcast.functions.timecols import hour_index, shift
from gridcast.operators import grid as G

EPS = 1e-10
Z_BY_LEVEL = {80: 1.28, 90: 1.645, 95: 1.96}


def with_cut(df: DataFrame, keys: Sequence[str], ts: str = "ts", days_before_end: int = 30, cut: str | None = None) -> DataFrame:
    """Adds ``_cut``: a fixed instant, or by default ``days_before_end`` days before each key's last ts."""
    keys = list(keys)
    if cut is not None:
        return df.withColumn("_cut", F.lit(cut).cast("timestamp"))
    last = df.groupBy(*keys).agg(F.max(ts).alias("_last"))
    return df.join(last, keys).withColumn("_cut", shift("_last", days=-days_before_end)).drop("_last")


def time_split(df: DataFrame, keys: Sequence[str], ts: str = "ts", closed: str = "both", cut: str | None = None, days_before_end: int = 30) -> DataFrame:
    """One row per input row and set: train is ``ts <= cut`` (closed='both') or ``ts < cut`` ('left'); test is ``ts >= cut``."""
    if closed not in ("both", "left"):
        raise ValueError("closed must be 'both' or 'left'")
    x = with_cut(df, keys, ts, days_before_end, cut)
    train = (F.col(ts) <= F.col("_cut")) if closed == "both" else (F.col(ts) < F.col("_cut"))
    sets = F.array(F.when(train, F.lit("train")), F.when(F.col(ts) >= F.col("_cut"), F.lit("test")))
    return x.select(*keys, ts, F.explode(F.filter(sets, lambda s: s.isNotNull())).alias("split"))


def row_positions(df: DataFrame, keys: Sequence[str], ts: str = "ts", block: int = G.BLOCK) -> DataFrame:
    """Numbers each key's distinct timestamps 1..n in time order, with ``n``; per-block counts plus carries."""
    keys = list(keys)
    x = df.select(*keys, ts, hour_index(ts).alias("_h")).distinct().withColumn("_tb", G.block_of(F.col("_h"), block))
    counts = x.groupBy(*keys, "_tb").agg(F.count(F.lit(1)).alias("_c"))
    prior = Window.partitionBy(*keys).orderBy("_tb").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*keys)
    offsets = counts.select(*keys, "_tb", F.coalesce(F.sum("_c").over(prior), F.lit(0)).alias("_off"), F.sum("_c").over(whole).alias("n"))
    w = Window.partitionBy(*keys, "_tb").orderBy(ts)
    return x.join(offsets, [*keys, "_tb"]).select(*keys, ts, (F.col("_off") + F.row_number().over(w)).alias("pos"), "n")


def fraction_split(df: DataFrame, keys: Sequence[str], ts: str = "ts", frac: float = 0.8) -> DataFrame:
    """Rows 1..floor(frac*n) of each key in time order train; the rest validate."""
    p = row_positions(df, keys, ts)
    return p.select(*keys, ts, F.when(F.col("pos") <= F.floor(F.col("n") * frac), F.lit("train")).otherwise(F.lit("validate")).alias("split"))


def require_history(df: DataFrame, keys: Sequence[str], value: str, min_rows: int = 100) -> DataFrame:
    """Rows of keys with at least ``min_rows`` present values of ``value``."""
    keys = list(keys)
    ok = df.groupBy(*keys).agg(F.count_if(is_present(value)).alias("_n")).filter(F.col("_n") >= min_rows)
    return df.join(ok.select(*keys), keys, "left_semi")


def metric_columns(actual: str = "actual", predicted: str = "predicted") -> list[Column]:
    """Count, MAE, RMSE, SMAPE, WMAPE, R-squared and both means over rows where both are present."""
    both = is_present(actual) & is_present(predicted)
    a = F.when(both, F.col(actual))
    p = F.when(both, F.col(predicted))
    e = F.abs(p - a)
    n = F.count(a)
    sse = F.sum(e * e)
    sst = F.var_pop(a) * n
    return [
        n.alias("n"),
        F.avg(e).alias("mae"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        (100.0 * F.avg(2.0 * e / (F.abs(a) + F.abs(p) + EPS))).alias("smape"),
        (100.0 * F.sum(e * F.abs(a) / (F.abs(a) + EPS)) / (F.sum(F.abs(a)) + EPS)).alias("wmape"),
        F.when(sst > 0, 1.0 - sse / sst).alias("r2"),
        F.avg(a).alias("mean_actual"),
        F.avg(p).alias("mean_predicted"),
    ]


METRICS = ["n", "mae", "rmse", "smape", "wmape", "r2", "mean_actual", "mean_predicted"]


def point_metrics(df: DataFrame, by: Sequence[str]) -> DataFrame:
    return df.groupBy(*by).agg(*metric_columns()).select(*by, *METRICS)


def fold_summary(metrics: DataFrame, by: Sequence[str]) -> DataFrame:
    """Unweighted mean and population deviation across folds of RMSE, SMAPE and R-squared."""
    aggs = [F.countDistinct("fold").alias("n_folds")]
    for m in ("rmse", "smape", "r2"):
        aggs += [F.avg(m).alias(f"{m}_mean"), F.stddev_pop(m).alias(f"{m}_std")]
    return metrics.groupBy(*by).agg(*aggs)


def interval_metrics(df: DataFrame, by: Sequence[str], lower: str = "lower", upper: str = "upper", actual: str = "actual") -> DataFrame:
    """Share of actuals inside ``[lower, upper]`` (in percent) and mean width, over rows with all three present."""
    ok = is_present(actual) & is_present(lower) & is_present(upper)
    x = df.filter(ok)
    inside = ((F.col(actual) >= F.col(lower)) & (F.col(actual) <= F.col(upper))).cast("double")
    return x.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), (100.0 * F.avg(inside)).alias("coverage"), F.avg(F.col(upper) - F.col(lower)).alias("mean_width")
    )


def gaussian_interval(df: DataFrame, level: int = 90, mean: str = "predicted", std: str = "predicted_std") -> DataFrame:
    """``mean -/+ z*std`` with z = 1.28, 1.645 or 1.96 for 80, 90 or 95 percent."""
    if level not in Z_BY_LEVEL:
        raise ValueError("level must be 80, 90 or 95")
    z = Z_BY_LEVEL[level]
    return df.withColumns({"lower": F.col(mean) - z * F.col(std), "upper": F.col(mean) + z * F.col(std)})


def widen_forecasts(df: DataFrame, keys: Sequence[str], horizons: Sequence[int], on: str = "target_ts") -> DataFrame:
    """One column ``h{h}`` per horizon with the prediction for that target; ``actual`` alongside."""
    keys = list(keys)
    wide = df.groupBy(*keys, on).pivot("horizon", list(horizons)).agg(F.first("predicted"))
    actual = df.groupBy(*keys, on).agg(F.max("actual").alias("actual"))
    out = actual.join(wide, [*keys, on])
    return out.select(*keys, on, "actual", *[F.col(str(h)).alias(f"h{h}") for h in horizons])


def top_importances(df: DataFrame, by: Sequence[str], n: int = 20) -> DataFrame:
    """The ``n`` largest importances per group, ties by feature name."""
    w = Window.partitionBy(*by).orderBy(F.col("importance").desc(), F.col("feature"))
    r = df.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= n)
    return r.select(*by, "rank", "feature", "importance")


def residual_rows(df: DataFrame) -> DataFrame:
    return df.filter(is_present("actual") & is_present("predicted")).withColumn("residual", F.col("actual") - F.col("predicted"))


def cumulative_counts(df: DataFrame, keys: Sequence[str], ts: str = "ts") -> DataFrame:
    """For every hour of each key's grid: ``cum`` = input rows with hour <= that hour; with ``_lo``, ``_hi``."""
    keys = list(keys)
    g = G.own_rows(G.hourly_grid(df.select(*keys, ts), keys, [], ts=ts))
    run = Window.partitionBy(*keys, "_blk").orderBy("_h").rowsBetween(Window.unboundedPreceding, 0)
    local = g.withColumn("_lc", F.sum("_present").over(run))
    tot = g.groupBy(*keys, "_blk").agg(F.sum("_present").alias("_bt"))
    prior = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carry = tot.select(*keys, "_blk", F.coalesce(F.sum("_bt").over(prior), F.lit(0)).alias("_carry"))
    return local.join(carry, [*keys, "_blk"]).select(*keys, "_h", (F.col("_lc") + F.col("_carry")).alias("cum"))


def count_in_ranges(ranges: DataFrame, cum: DataFrame, keys: Sequence[str], start: str, end: str, out: str) -> DataFrame:
    """Adds ``out`` = input rows with ``start <= ts < end`` to each row of ``ranges``.

    The count is ``cum(last hour before end) - cum(last hour before start)``,
    with lookups clamped to the key's grid (0 before it, the total after it).
    """
    keys = list(keys)
    bounds = cum.groupBy(*keys).agg(F.min("_h").alias("_lo"), F.max("_h").alias("_hi"))

    def before(col: str) -> Column:
        return F.least(F.ceil(F.unix_seconds(F.col(col)) / 3600).cast("bigint") - 1, F.col("_hi"))

    r = ranges.join(bounds, keys, "left").withColumns({"_qs": before(start), "_qe": before(end)})
    look_s = cum.select(*keys, F.col("_h").alias("_qs"), F.col("cum").alias("_cs"))
    look_e = cum.select(*keys, F.col("_h").alias("_qe"), F.col("cum").alias("_ce"))
    j = r.join(look_s, [*keys, "_qs"], "left").join(look_e, [*keys, "_qe"], "left")
    cs = F.when(F.col("_qs") < F.col("_lo"), F.lit(0)).otherwise(F.coalesce(F.col("_cs"), F.lit(0)))
    ce = F.when(F.col("_qe") < F.col("_lo"), F.lit(0)).otherwise(F.coalesce(F.col("_ce"), F.lit(0)))
    return j.withColumn(out, (ce - cs).cast("bigint")).drop("_lo", "_hi", "_qs", "_qe", "_cs", "_ce")


def rolling_folds(
    df: DataFrame, keys: Sequence[str], ts: str = "ts", window_days: int = 365, step_days: int = 7, test_days: int = 7
) -> DataFrame:
    """Fold i trains on ``[start + i*step, start + i*step + window)`` and tests on the next ``test`` days,
    kept while the test end is not after the key's last ts; ``start`` is its first ts."""
    keys = list(keys)
    b = df.groupBy(*keys).agg(F.min(ts).alias("_start"), F.max(ts).alias("_end"))
    span = F.unix_seconds("_end") - F.unix_seconds("_start") - (window_days + test_days) * 86400
    last_fold = F.floor(span / (step_days * 86400))
    folds = b.filter(span >= 0).select(*keys, "_start", F.explode(F.sequence(F.lit(0).cast("bigint"), last_fold.cast("bigint"))).alias("fold"))
    folds = folds.select(
        *keys,
        F.col("fold").cast("int").alias("fold"),
        shift("_start", days=F.col("fold") * step_days).alias("train_start"),
        shift("_start", days=F.col("fold") * step_days + window_days).alias("train_end"),
    )
    folds = folds.withColumns({"test_start": F.col("train_end"), "test_end": shift("train_end", days=test_days)})
    return folds


def count_fold_rows(folds: DataFrame, df: DataFrame, keys: Sequence[str], ts: str = "ts") -> DataFrame:
    cum = cumulative_counts(df, keys, ts)
    x = count_in_ranges(folds, cum, keys, "train_start", "train_end", "n_train")
    return count_in_ranges(x, cum, keys, "test_start", "test_end", "n_test")


def forecast_origins(
    df: DataFrame,
    keys: Sequence[str],
    ts: str = "ts",
    start: str | None = None,
    every: str = "day",
    at_hour: int = 12,
    window_days: int = 90,
    after_days: int = 0,
) -> DataFrame:
    """Origins at ``at_hour`` UTC every day or week, present in the data.

    Days and weeks count from the date of ``start``, by default ``after_days`` days after each key's first ts.
    """
    keys = list(keys)
    if every not in ("day", "week"):
        raise ValueError("every must be 'day' or 'week'")
    rows = df.select(*keys, ts).distinct()
    if start is None:
        first = rows.groupBy(*keys).agg(shift(F.min(ts), days=after_days).alias("_start"))
        rows = rows.join(first, keys)
    else:
        rows = rows.withColumn("_start", F.lit(start).cast("timestamp"))
    h = hour_index(ts)
    on_hour = (F.pmod(h, F.lit(24)) == at_hour) & (F.col(ts) >= F.col("_start"))
    if every == "week":
        start_day = F.floor(F.unix_seconds("_start") / 86400)
        on_hour = on_hour & (F.pmod(F.floor(h / 24) - start_day, F.lit(7)) == 0)
    o = rows.filter(on_hour).select(*keys, F.col(ts).alias("origin"))
    o = o.withColumns({"history_start": shift("origin", days=-window_days), "history_end": F.col("origin")})
    return o
