"""Profiles of many series at once: summaries, shapes, histograms, completeness,
outliers, seasonal box plots, daily and monthly views, correlations and top values.

Multi-column profiles aggregate every column in one wide ``groupBy`` and then
turn the one-row-per-key result into long rows with ``inline``, so the data is
never multiplied by the number of columns before aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.functions.numeric import finite, is_infinite, is_nan_or_null, is_present, safe_corr
from gridcast.functions.timecols import DEFAULT_TZ, local_date, local_wall_clock, shift
from gridcast.operators import grid as G
from gridcast.operators.ranking import top_k

STATS = ["count", "mean", "std", "min", "q25", "q50", "q75", "max"]


def _long(wide: DataFrame, keys: Sequence[str], cols: Sequence[str], fields: Sequence[str], name: str = "column") -> DataFrame:
    """Turns ``{c}__{field}`` columns of a per-key table into one row per (key, column)."""
    items = F.array(
        *[F.struct(F.lit(c).alias(name), *[F.col(f"{c}__{f}").alias(f) for f in fields]) for c in cols]
    )
    return wide.select(*keys, F.inline(items))


def summary_aggs(c: str, value: Column) -> list[Column]:
    q = F.percentile(value, [0.25, 0.5, 0.75])
    return [
        F.count(value).alias(f"{c}__count"),
        F.avg(value).alias(f"{c}__mean"),
        F.when(F.count(value) >= 2, F.stddev_samp(value)).alias(f"{c}__std"),
        F.min(value).alias(f"{c}__min"),
        q.alias(f"{c}__q"),
        F.max(value).alias(f"{c}__max"),
    ]


def describe(df: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Count, mean, sample deviation, minimum, exact quartiles and maximum of present values."""
    keys = list(keys)
    aggs = []
    for c in cols:
        aggs += summary_aggs(c, finite(c))
    wide = df.groupBy(*keys).agg(*aggs)
    for c in cols:
        wide = wide.withColumns(
            {f"{c}__q25": F.col(f"{c}__q")[0], f"{c}__q50": F.col(f"{c}__q")[1], f"{c}__q75": F.col(f"{c}__q")[2]}
        )
    return _long(wide, keys, cols, STATS)


def describe_one(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """``describe`` of a single column, one row per key with the statistics as columns."""
    out = describe(df, keys, [value])
    return out.drop("column")


def moment_columns(value: Column) -> list[Column]:
    n = F.count(value)
    g1 = F.skewness(value)
    g2 = F.kurtosis(value)
    var_ok = F.var_pop(value) > 0
    return [
        n.alias("n"),
        F.avg(value).alias("mean"),
        F.percentile(value, 0.5).alias("median"),
        F.stddev_pop(value).alias("std_pop"),
        (F.max(value) - F.min(value)).alias("range"),
        F.when(var_ok & (n >= 3), g1 * F.sqrt(n * (n - 1.0)) / (n - 2.0)).alias("skewness"),
        F.when(var_ok & (n >= 4), ((n + 1.0) * g2 + 6.0) * (n - 1.0) / ((n - 2.0) * (n - 3.0))).alias("kurtosis"),
    ]


MOMENT_FIELDS = ["n", "mean", "median", "std_pop", "range", "skewness", "kurtosis"]


def distribution_moments(df: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Mean, median, population deviation, range, bias-corrected skewness and excess kurtosis."""
    keys = list(keys)
    aggs = []
    for c in cols:
        aggs += [m.alias(f"{c}__{f}") for m, f in zip(moment_columns(finite(c)), MOMENT_FIELDS)]
    return _long(df.groupBy(*keys).agg(*aggs), keys, cols, MOMENT_FIELDS)


def histogram_bins(df: DataFrame, keys: Sequence[str], value: str, bins: int | None = None) -> DataFrame:
    """Equal-width bins of present values from min to max; the last bin includes the maximum.

    ``bins`` defaults to ``floor(sqrt(n))``. A key with a single distinct value
    gets one bin with ``lo = hi``. One row per (key, bin) including empty bins:
    ``bin``, ``lo``, ``hi``, ``centre``, ``count``. Edges are ``min + i*width``
    with the last edge set to the maximum; a value on an inner edge belongs to
    the bin it opens.
    """
    keys = list(keys)
    x = df.select(*keys, finite(value).alias("_x")).filter(F.col("_x").isNotNull())
    nb = F.lit(bins) if bins else F.floor(F.sqrt(F.count(F.lit(1)))).cast("int")
    stats = x.groupBy(*keys).agg(F.min("_x").alias("_mn"), F.max("_x").alias("_mx"), nb.alias("_nb"))
    stats = stats.withColumn("_nb", F.when(F.col("_mn") == F.col("_mx"), F.lit(1)).otherwise(F.col("_nb")))
    step = (F.col("_mx") - F.col("_mn")) / F.col("_nb")

    def edge(i):
        return F.when(i >= F.col("_nb"), F.col("_mx")).otherwise(i * step + F.col("_mn"))

    j = x.join(stats, keys)
    raw = F.least(F.greatest(F.floor((F.col("_x") - F.col("_mn")) / step), F.lit(0)), F.col("_nb") - 1).cast("int")
    j = j.withColumn("_b", F.when(F.col("_mn") == F.col("_mx"), F.lit(0)).otherwise(raw))
    j = j.withColumn("_b", F.when(F.col("_x") < edge(F.col("_b")), F.col("_b") - 1).otherwise(F.col("_b")))
    j = j.withColumn(
        "_b",
        F.when((F.col("_x") >= edge(F.col("_b") + 1)) & (F.col("_b") != F.col("_nb") - 1), F.col("_b") + 1).otherwise(
            F.col("_b")
        ),
    )
    counts = j.groupBy(*keys, "_b").agg(F.count(F.lit(1)).alias("count"))
    all_bins = stats.select(*keys, "_mn", "_mx", "_nb", F.explode(F.sequence(F.lit(0), F.col("_nb") - 1)).alias("bin"))
    out = all_bins.join(counts.withColumnRenamed("_b", "bin"), [*keys, "bin"], "left")
    lo = edge(F.col("bin"))
    hi = edge(F.col("bin") + 1)
    return out.select(
        *keys,
        F.col("bin").cast("int").alias("bin"),
        lo.alias("lo"),
        hi.alias("hi"),
        ((lo + hi) / 2.0).alias("centre"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
    )


def missing_report(df: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Per key and column: rows, NULL-or-NaN count and share, infinity count, and a rank by missing count."""
    keys = list(keys)
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for c in cols:
        aggs += [F.count_if(is_nan_or_null(c)).alias(f"{c}__n_missing"), F.count_if(is_infinite(c)).alias(f"{c}__n_infinite")]
    wide = df.groupBy(*keys).agg(*aggs)
    long = _long(wide, [*keys, "n_rows"], cols, ["n_missing", "n_infinite"])
    w = Window.partitionBy(*keys).orderBy(F.col("n_missing").desc(), F.col("column"))
    return long.select(
        *keys,
        "column",
        "n_rows",
        "n_missing",
        (100.0 * F.col("n_missing") / F.col("n_rows")).alias("pct_missing"),
        "n_infinite",
        F.row_number().over(w).cast("int").alias("rank"),
    )


def missing_timestamps(df: DataFrame, keys: Sequence[str], cols: Sequence[str], ts: str = "ts") -> DataFrame:
    """Instants on the hourly grid where a column is NULL or NaN, or the hour is absent (every column)."""
    keys = list(keys)
    g = G.own_rows(G.hourly_grid(df, keys, cols, ts=ts, clean=False))
    items = F.array(*[F.struct(F.lit(c).alias("column"), is_nan_or_null(c).alias("_miss")) for c in cols])
    long = g.select(*keys, "ts", (F.col("_present") == 0).alias("absent"), F.inline(items))
    return long.filter(F.col("_miss") | F.col("absent")).select(*keys, "column", "ts", "absent")


def tukey_outliers(df: DataFrame, keys: Sequence[str], cols: Sequence[str], ts: str = "ts", k: float = 1.5, first: int = 5) -> DataFrame:
    """Per key and column: quartiles, Tukey fences, count and share outside, and the first outliers by time."""
    keys = list(keys)
    long = df.select(
        *keys, ts, F.inline(F.array(*[F.struct(F.lit(c).alias("column"), finite(c).alias("value")) for c in cols]))
    ).filter(F.col("value").isNotNull())
    q = long.groupBy(*keys, "column").agg(F.count(F.lit(1)).alias("n"), F.percentile("value", [0.25, 0.75]).alias("_q"))
    q = q.select(*keys, "column", "n", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q75"))
    q = q.withColumns({"lower": F.col("q25") - k * (F.col("q75") - F.col("q25")), "upper": F.col("q75") + k * (F.col("q75") - F.col("q25"))})
    j = long.join(q.select(*keys, "column", "lower", "upper"), [*keys, "column"])
    outl = j.filter((F.col("value") < F.col("lower")) | (F.col("value") > F.col("upper")))
    counts = outl.groupBy(*keys, "column").agg(F.count(F.lit(1)).alias("n_outliers"))
    firsts = top_k(outl.select(*keys, "column", ts, "value"), [*keys, "column"], [F.col(ts), F.col("value")], first)
    first_arr = firsts.groupBy(*keys, "column").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rank", "value"))), lambda e: e["value"]).alias("first_outliers")
    )
    out = q.join(counts, [*keys, "column"], "left").join(first_arr, [*keys, "column"], "left")
    return out.select(
        *keys,
        "column",
        "n",
        "q25",
        "q75",
        "lower",
        "upper",
        F.coalesce(F.col("n_outliers"), F.lit(0)).cast("bigint").alias("n_outliers"),
        (100.0 * F.coalesce(F.col("n_outliers"), F.lit(0)) / F.col("n")).alias("pct_outliers"),
        F.coalesce(F.col("first_outliers"), F.array().cast("array<double>")).alias("first_outliers"),
    )


def seasonal_box_stats(df: DataFrame, keys: Sequence[str], value: str, ts: str = "ts", tz: str = DEFAULT_TZ, k: float = 1.5) -> DataFrame:
    """Quartiles, whiskers (extreme values within 1.5 IQR) and outliers by local hour, weekday, month and overall."""
    keys = list(keys)
    loc = local_wall_clock(ts, tz)
    groups = F.array(
        F.struct(F.lit("hour").alias("grouping"), F.hour(loc).alias("group")),
        F.struct(F.lit("day_of_week").alias("grouping"), F.weekday(loc).alias("group")),
        F.struct(F.lit("month").alias("grouping"), F.month(loc).alias("group")),
        F.struct(F.lit("all").alias("grouping"), F.lit(0).alias("group")),
    )
    x = df.select(*keys, finite(value).alias("_x"), F.inline(groups)).filter(F.col("_x").isNotNull())
    g = [*keys, "grouping", "group"]
    q = x.groupBy(*g).agg(F.count(F.lit(1)).alias("n"), F.percentile("_x", [0.25, 0.5, 0.75]).alias("_q"))
    q = q.select(*g, "n", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q75"))
    iqr = F.col("q75") - F.col("q25")
    q = q.withColumns({"_lo": F.col("q25") - k * iqr, "_hi": F.col("q75") + k * iqr})
    j = x.join(q.select(*g, "_lo", "_hi"), g)
    inside = (F.col("_x") >= F.col("_lo")) & (F.col("_x") <= F.col("_hi"))
    w = j.groupBy(*g).agg(
        F.min(F.when(inside, F.col("_x"))).alias("whisker_low"),
        F.max(F.when(inside, F.col("_x"))).alias("whisker_high"),
    )
    out = q.join(w, g)
    j2 = x.join(out.select(*g, "whisker_low", "whisker_high"), g)
    beyond = j2.groupBy(*g).agg(
        F.count_if((F.col("_x") < F.col("whisker_low")) | (F.col("_x") > F.col("whisker_high"))).alias("n_outliers")
    )
    return out.join(beyond, g).select(
        *keys, "grouping", F.col("group").cast("int").alias("group"), "n", "q25", "median", "q75", "whisker_low", "whisker_high", "n_outliers"
    )


def monthly_means(df: DataFrame, keys: Sequence[str], value: str, ts: str = "ts", tz: str = DEFAULT_TZ) -> DataFrame:
    """Mean and count of present values per local month number, pooling years."""
    x = df.select(*keys, F.month(local_wall_clock(ts, tz)).alias("month"), finite(value).alias("_x")).filter(F.col("_x").isNotNull())
    return x.groupBy(*keys, "month").agg(F.avg("_x").alias("mean"), F.count(F.lit(1)).alias("n"))


def daily_volatility(df: DataFrame, keys: Sequence[str], value: str, ts: str = "ts", tz: str = DEFAULT_TZ) -> DataFrame:
    """Count and sample deviation of present values per local date."""
    x = df.select(*keys, local_date(ts, tz).alias("local_date"), finite(value).alias("_x")).filter(F.col("_x").isNotNull())
    return x.groupBy(*keys, "local_date").agg(
        F.count(F.lit(1)).alias("n"), F.when(F.count(F.lit(1)) >= 2, F.stddev_samp("_x")).alias("std")
    )


def daily_means(df: DataFrame, keys: Sequence[str], value: str, ts: str = "ts", tz: str = DEFAULT_TZ) -> DataFrame:
    x = df.select(*keys, local_date(ts, tz).alias("local_date"), finite(value).alias("_x")).filter(F.col("_x").isNotNull())
    return x.groupBy(*keys, "local_date").agg(F.avg("_x").alias("value"))


def every_key(df: DataFrame, keys: Sequence[str], summary: DataFrame, counts: Sequence[str]) -> DataFrame:
    """``summary`` with one row per key of ``df``; keys that it lacks get zero ``counts`` and NULL elsewhere."""
    return df.select(*keys).distinct().join(summary, list(keys), "left").fillna(0, list(counts))


def daily_changes(df: DataFrame, keys: Sequence[str], value: str, ts: str = "ts", tz: str = DEFAULT_TZ) -> DataFrame:
    """Change of the daily mean from the previous calendar day, summarised per key."""
    keys = list(keys)
    d = daily_means(df, keys, value, ts, tz)
    prev = d.select(*keys, F.date_add("local_date", 1).alias("local_date"), F.col("value").alias("_prev"))
    ch = d.join(prev, [*keys, "local_date"]).select(*keys, "local_date", (F.col("value") - F.col("_prev")).alias("change"))
    days = F.datediff("local_date", F.lit("1970-01-01"))
    summary = ch.groupBy(*keys).agg(
        F.count("change").alias("n_changes"),
        F.avg("change").alias("mean_change"),
        F.when(F.count("change") >= 2, F.stddev_samp("change")).alias("std_change"),
        F.max("change").alias("max_rise"),
        F.min_by("local_date", F.struct(-F.col("change"), days)).alias("max_rise_date"),
        F.min("change").alias("max_fall"),
        F.min_by("local_date", F.struct(F.col("change"), days)).alias("max_fall_date"),
    )
    return every_key(df, keys, summary, ["n_changes"])


def recent_hourly_profile(df: DataFrame, keys: Sequence[str], value: str, days: int = 30, ts: str = "ts", tz: str = DEFAULT_TZ) -> DataFrame:
    """Mean and count of present values per local hour over the last ``days`` of each key."""
    keys = list(keys)
    last = df.groupBy(*keys).agg(F.max(ts).alias("_last"))
    x = df.join(last, keys).filter(F.col(ts) >= shift("_last", days=-days))
    x = x.select(*keys, F.hour(local_wall_clock(ts, tz)).alias("local_hour"), finite(value).alias("_x")).filter(F.col("_x").isNotNull())
    return x.groupBy(*keys, "local_hour").agg(F.avg("_x").alias("mean"), F.count(F.lit(1)).alias("n"))


def distinct_levels(df: DataFrame, keys: Sequence[str], value: str, steps: int = 10) -> DataFrame:
    """Distinct present values: their count, range and the first steps between consecutive ones."""
    keys = list(keys)
    x = df.select(*keys, finite(value).alias("v")).filter(F.col("v").isNotNull()).distinct()
    summary = x.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_distinct"), F.min("v").alias("min"), F.max("v").alias("max"))
    smallest = top_k(x, keys, [F.col("v")], steps + 1)
    arr = smallest.groupBy(*keys).agg(F.array_sort(F.collect_list("v")).alias("_vals"))
    diffs = F.transform(
        F.sequence(F.lit(2), F.greatest(F.size("_vals"), F.lit(2))),
        lambda i: F.element_at("_vals", i) - F.element_at("_vals", i - 1),
    )
    arr = arr.select(*keys, F.when(F.size("_vals") >= 2, diffs).otherwise(F.array().cast("array<double>")).alias("steps"))
    out = every_key(df, keys, summary.join(arr, keys, "left"), ["n_distinct"])
    return out.select(*keys, "n_distinct", "min", "max", F.coalesce("steps", F.array().cast("array<double>")).alias("steps"))


def nonzero_changes(g: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Summary of non-zero hour-to-hour changes on a block grid built with ``before >= 1``."""
    w = Window.partitionBy(*keys, "_blk").orderBy("_h")
    d = g.select("*", (F.col(value) - F.lag(value, 1).over(w)).alias("_d"))
    d = G.own_rows(d).filter(F.col("_d").isNotNull() & (F.col("_d") != 0))
    summary = d.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("_d").alias("mean"),
        F.when(F.count(F.lit(1)) >= 2, F.stddev_samp("_d")).alias("std"),
        F.min("_d").alias("min"),
        F.max("_d").alias("max"),
        F.count_if(F.col("_d") > 0).alias("n_rise"),
        F.count_if(F.col("_d") < 0).alias("n_fall"),
    )
    return every_key(g, keys, summary, ["n", "n_rise", "n_fall"])


def correlation_matrix(df: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Pearson correlation and pair count for every ordered pair of columns, over rows where both are present."""
    keys = list(keys)
    x = df.select(*keys, *[finite(c).alias(c) for c in cols])
    aggs = []
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    for a, b in pairs:
        aggs += [F.regr_count(b, a).alias(f"{a}|{b}__n"), safe_corr(a, b).alias(f"{a}|{b}__corr")]
    wide = x.groupBy(*keys).agg(*aggs)
    items = []
    for a, b in pairs:
        items.append(F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.col(f"`{a}|{b}__n`").alias("n"), F.col(f"`{a}|{b}__corr`").alias("corr")))
        if a != b:
            items.append(F.struct(F.lit(b).alias("a"), F.lit(a).alias("b"), F.col(f"`{a}|{b}__n`").alias("n"), F.col(f"`{a}|{b}__corr`").alias("corr")))
    return wide.select(*keys, F.inline(F.array(*items)))


def lagged_correlations(g: DataFrame, keys: Sequence[str], target: str, drivers: Sequence[str], lags: Sequence[int]) -> DataFrame:
    """Correlation of ``target[t]`` with ``driver[t - lag]`` on a block grid built with ``before >= max(lags)``."""
    keys = list(keys)
    w = Window.partitionBy(*keys, "_blk").orderBy("_h")
    lagged = g.select(*keys, "_own", target, *[F.lag(d, k).over(w).alias(f"{d}__{k}") for d in drivers for k in lags])
    own = G.own_rows(lagged)
    aggs = []
    for d in drivers:
        for k in lags:
            c = f"{d}__{k}"
            aggs += [F.regr_count(target, c).alias(f"{c}__n"), safe_corr(c, target).alias(f"{c}__corr")]
    wide = own.groupBy(*keys).agg(*aggs)
    items = [
        F.struct(F.lit(d).alias("driver"), F.lit(k).alias("lag"), F.col(f"{d}__{k}__n").alias("n"), F.col(f"{d}__{k}__corr").alias("corr"))
        for d in drivers
        for k in lags
    ]
    return wide.select(*keys, F.inline(F.array(*items)))


def feed_accuracy(df: DataFrame, keys: Sequence[str], pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Per actual/forecast pair over rows where both are present: RMSE, MAE, MAPE (non-zero actuals), means, correlation."""
    keys = list(keys)
    aggs = []
    for a, f in pairs:
        both = is_present(a) & is_present(f)
        av = F.when(both, F.col(a))
        fv = F.when(both, F.col(f))
        e = fv - av
        aggs += [
            F.count(av).alias(f"{a}__n"),
            F.sqrt(F.avg(e * e)).alias(f"{a}__rmse"),
            F.avg(F.abs(e)).alias(f"{a}__mae"),
            (100.0 * F.avg(F.when(av != 0, F.abs(e) / F.abs(av)))).alias(f"{a}__mape"),
            F.avg(av).alias(f"{a}__mean_actual"),
            F.avg(fv).alias(f"{a}__mean_forecast"),
            safe_corr(av, fv).alias(f"{a}__corr"),
        ]
    wide = df.groupBy(*keys).agg(*aggs)
    return _long(wide, keys, [a for a, _ in pairs], ["n", "rmse", "mae", "mape", "mean_actual", "mean_forecast", "corr"], name="actual")


def top_values(df: DataFrame, keys: Sequence[str], value: str, n: int = 10) -> DataFrame:
    """The ``n`` most frequent present values per key, ties by smaller value."""
    keys = list(keys)
    counts = df.select(*keys, finite(value).alias("value")).filter(F.col("value").isNotNull()).groupBy(*keys, "value").agg(
        F.count(F.lit(1)).alias("n")
    )
    best = top_k(counts, keys, [F.col("n").desc(), F.col("value")], n)
    return best.select(*keys, F.col("rank").cast("int").alias("rank"), "value", "n")


def resample_daily_mean(df: DataFrame, keys: Sequence[str], cols: Sequence[str], ts: str = "ts", tz: str = DEFAULT_TZ) -> DataFrame:
    """Means of present values per local date, for every date from each key's first to last; ``n_hours`` counts input rows."""
    keys = list(keys)
    x = df.select(*keys, local_date(ts, tz).alias("local_date"), *[finite(c).alias(c) for c in cols])
    daily = x.groupBy(*keys, "local_date").agg(F.count(F.lit(1)).alias("n_hours"), *[F.avg(c).alias(c) for c in cols])
    bounds = daily.groupBy(*keys).agg(F.min("local_date").alias("_lo"), F.max("local_date").alias("_hi"))
    spine = bounds.select(*keys, F.explode(F.sequence("_lo", "_hi")).alias("local_date"))
    out = spine.join(daily, [*keys, "local_date"], "left")
    return out.select(*keys, "local_date", F.coalesce("n_hours", F.lit(0)).cast("bigint").alias("n_hours"), *cols)


def rank_correlations(features: DataFrame, keys: Sequence[str], target: str, groups: dict[str, Sequence[str]], n: int = 10) -> DataFrame:
    """Features ranked by signed correlation with ``target`` per group and overall, NULLs last, ties by name."""
    keys = list(keys)
    names = [(g, c) for g, cs in groups.items() for c in cs]
    aggs = [safe_corr(F.col(c).cast("double"), F.col(target)).alias(f"{c}__corr") for _, c in names]
    wide = features.groupBy(*keys).agg(*aggs)
    items = [F.struct(F.lit(g).alias("grp"), F.lit(c).alias("feature"), F.col(f"{c}__corr").alias("corr")) for g, c in names]
    long = wide.select(*keys, F.inline(F.array(*items)))
    long = long.unionByName(long.withColumn("grp", F.lit("all")))
    w = Window.partitionBy(*keys, "grp").orderBy(F.col("corr").desc_nulls_last(), F.col("feature"))
    ranked = long.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= n)
    return ranked.select(*keys, "grp", "rank", "feature", "corr")
