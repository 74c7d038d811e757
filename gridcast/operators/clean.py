"""Cleaning: range and fence masks, fills, interpolation, and complete-row filters.

Masks and fills work per series in time order. Bounded fills use block windows
with context rows; unbounded fills use the per-block carries of
``grid.neighbours``, so no series is held by a single task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.functions.numeric import clip_lower, finite, is_present
from gridcast.functions.timecols import from_hour_index, hour_index
from gridcast.operators import grid as G

# Physical ranges outside of which a value is blanked (bounds are kept).
VALUE_RANGES: dict[str, tuple[float, float]] = {
    "price_eur_per_mwh": (0.0, 300.0),
    "wind": (0.0, 6000.0),
    "solar": (0.0, 6000.0),
    "coal": (600.0, 700.0),
    "consumption": (0.0, 25000.0),
}
# Interquartile-fence multipliers: wider for the weather-driven and load measures.
IQR_MULTIPLIERS: dict[str, float] = {
    "wind": 2.5,
    "solar": 2.5,
    "consumption": 2.5,
    "wind_forecast": 2.5,
    "solar_forecast": 2.5,
    "consumption_forecast": 2.5,
    "price_eur_per_mwh": 3.0,
    "coal": 3.0,
}


def out_of_range(c: str, ranges: Mapping[str, tuple[float, float]] = VALUE_RANGES) -> Column:
    """True when a present value lies strictly outside its range (never for unranged columns)."""
    if c not in ranges:
        return F.lit(False)
    lo, hi = ranges[c]
    x = finite(c)
    return F.coalesce((x < lo) | (x > hi), F.lit(False))


def mask_out_of_range(df: DataFrame, cols: Sequence[str], ranges: Mapping[str, tuple[float, float]] = VALUE_RANGES) -> DataFrame:
    """Blanks values strictly outside their range; NaN and infinities become NULL everywhere."""
    repl = {c: F.when(~out_of_range(c, ranges), finite(c)) for c in cols}
    return df.withColumns(repl)


def quartile_fences(
    df: DataFrame, keys: Sequence[str], cols: Sequence[str], multipliers: Mapping[str, float] = IQR_MULTIPLIERS
) -> DataFrame:
    """Per key and column: exact q25 and q75 of present values and the fences ``q25 - k*IQR``, ``q75 + k*IQR``.

    One row per key; the aggregate is partial on the map side.
    """
    aggs = []
    for c in cols:
        aggs.append(F.percentile(finite(c), [0.25, 0.75]).alias(f"_q_{c}"))
    q = df.groupBy(*keys).agg(*aggs)
    out = []
    for c in cols:
        k = multipliers.get(c, 1.5)
        q25, q75 = F.col(f"_q_{c}")[0], F.col(f"_q_{c}")[1]
        iqr = q75 - q25
        out += [(q25 - k * iqr).alias(f"_lo_{c}"), (q75 + k * iqr).alias(f"_hi_{c}")]
    return q.select(*keys, *out)


def outside_fence(c: str) -> Column:
    x = finite(c)
    return F.coalesce((x < F.col(f"_lo_{c}")) | (x > F.col(f"_hi_{c}")), F.lit(False))


def mask_iqr(df: DataFrame, keys: Sequence[str], cols: Sequence[str], multipliers: Mapping[str, float] = IQR_MULTIPLIERS) -> DataFrame:
    """Blanks values strictly outside per-key interquartile fences; values on a fence stay."""
    fences = quartile_fences(df, keys, cols, multipliers)
    j = df.join(fences, list(keys), "left")
    repl = {c: F.when(~outside_fence(c), finite(c)) for c in cols}
    helper = [f"_{t}_{c}" for c in cols for t in ("lo", "hi")]
    return j.withColumns(repl).drop(*helper)


def blocked_rows(df: DataFrame, keys: Sequence[str], cols: Sequence[str], ts: str = "ts", block: int = G.BLOCK) -> DataFrame:
    """Input rows (not a filled grid) split into time blocks, one row per (key, hour).

    Output matches ``grid.hourly_grid`` without context rows: keys, ``_blk``,
    ``_own``, ``_h``, ``ts``, cols as given.
    """
    keys = list(keys)
    x = df.select(*keys, hour_index(ts).alias("_h"), *[F.col(c).cast("double").alias(c) for c in cols])
    x = x.withColumn("_blk", G.block_of(F.col("_h"), block)).repartition(*keys, "_blk")
    x = x.groupBy(*keys, "_blk", "_h").agg(*[F.max(c).alias(c) for c in cols])
    return x.select(*keys, "_blk", F.lit(True).alias("_own"), "_h", from_hour_index("_h").alias("ts"), *cols)


def forward_fill_columns(cols: Sequence[str], w: Window, limit: int | None) -> dict[str, Column]:
    """Each column or, if missing, the last present value among the previous ``limit`` rows."""
    frame = w.rowsBetween(Window.unboundedPreceding if limit is None else -limit, 0)
    return {c: F.last(c, ignorenulls=True).over(frame) for c in cols}


def forward_fill(g: DataFrame, keys: Sequence[str], cols: Sequence[str], limit: int) -> DataFrame:
    """Bounded forward fill on a block grid built with ``before >= limit``; own rows only."""
    w = Window.partitionBy(*keys, "_blk").orderBy("_h")
    return G.own_rows(g.withColumns(forward_fill_columns(cols, w, limit)))


def fill_from_neighbours(g: DataFrame, keys: Sequence[str], cols: Sequence[str], forward: bool, backward: bool) -> DataFrame:
    """Unbounded fills: the last earlier present value (forward), then the next later one (backward)."""
    n = G.neighbours(g, keys, cols)
    repl = {}
    for c in cols:
        v = F.col(c)
        if forward:
            v = F.coalesce(v, F.col(f"_pv_{c}"))
        if backward:
            v = F.coalesce(v, F.col(f"_nv_{c}"))
        repl[c] = v
    helper = [f"_{t}_{c}" for c in cols for t in ("pi", "pv", "ni", "nv")]
    return n.withColumns(repl).drop(*helper)


def interpolation(c: str, limit: int | None, idx: str = "_h") -> Column:
    """Linear interpolation by grid position from ``grid.neighbours`` output.

    Inside a gap from (i, a) to (j, b), row k gets a + (b - a)(k - i)/(j - i) when
    k - i <= limit. Leading gaps stay NULL; trailing gaps repeat the last value
    for at most ``limit`` rows.
    """
    k = F.col(idx)
    i, a = F.col(f"_pi_{c}"), F.col(f"_pv_{c}")
    j, b = F.col(f"_ni_{c}"), F.col(f"_nv_{c}")
    within = F.lit(True) if limit is None else (k - i) <= limit
    inner = a + (b - a) * (k - i).cast("double") / (j - i).cast("double")
    return (
        F.when(F.col(c).isNotNull(), F.col(c))
        .when(i.isNull(), None)
        .when(j.isNull(), F.when(within, a))
        .when(within, inner)
    )


def interpolate_linear(g: DataFrame, keys: Sequence[str], cols: Sequence[str], limit: int | None) -> DataFrame:
    n = G.neighbours(g, keys, cols)
    helper = [f"_{t}_{c}" for c in cols for t in ("pi", "pv", "ni", "nv")]
    return n.withColumns({c: interpolation(c, limit) for c in cols}).drop(*helper)


def drop_incomplete(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keeps rows whose columns are all present and finite; values unchanged.

    The test is one ``forall`` over an array of the values rather than a long
    conjunction, which keeps planning fast for tables with hundreds of columns.
    """
    values = F.array(*[F.col(c).cast("double") for c in cols])
    ok = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return df.filter(ok)


def clip_labels(df: DataFrame, col: str, lower: float = 0.0) -> DataFrame:
    """Floors a label column at ``lower``; NULL, NaN and infinities become NULL."""
    return df.withColumn(col, clip_lower(finite(col), lower))


def removal_flags(cols: Sequence[str], ranges: Mapping[str, tuple[float, float]] = VALUE_RANGES) -> dict[str, Column]:
    """Per column: whether a present original value breaks the range rule, the fence rule, or either."""
    out = {}
    for c in cols:
        r = out_of_range(c, ranges)
        f = outside_fence(c)
        out[c] = F.struct(r.alias("range"), f.alias("iqr"), (r | f).alias("any"))
    return out


def remove_outliers(
    df: DataFrame,
    keys: Sequence[str],
    cols: Sequence[str],
    ts: str = "ts",
    ranges: Mapping[str, tuple[float, float]] = VALUE_RANGES,
    multipliers: Mapping[str, float] = IQR_MULTIPLIERS,
    fences: DataFrame | None = None,
) -> DataFrame:
    """Blanks values breaking the range or the fence rule (both judged on original
    values), then fills every column forward and then backward without limit.

    One output row per input (key, ts); input rows are not completed to a grid.
    ``fences`` may hold those of ``quartile_fences``, so that several jobs share them.
    """
    keys = list(keys)
    fences = quartile_fences(df, keys, cols, multipliers) if fences is None else fences
    flagged = df.join(fences, keys, "left")
    masked = flagged.select(
        *keys, ts, *[F.when(~(out_of_range(c, ranges) | outside_fence(c)), finite(c)).alias(c) for c in cols]
    )
    rows = blocked_rows(masked, keys, cols, ts=ts)
    filled = fill_from_neighbours(rows, keys, cols, forward=True, backward=True)
    return filled.select(*keys, "ts", *cols)


def outlier_counts(
    df: DataFrame,
    keys: Sequence[str],
    cols: Sequence[str],
    ranges: Mapping[str, tuple[float, float]] = VALUE_RANGES,
    multipliers: Mapping[str, float] = IQR_MULTIPLIERS,
    fences: DataFrame | None = None,
) -> DataFrame:
    """Per key and column: present values, and how many break the range rule, the fence rule, or either."""
    keys = list(keys)
    fences = quartile_fences(df, keys, cols, multipliers) if fences is None else fences
    j = df.join(fences, keys, "left")
    flags = removal_flags(cols, ranges)
    items = F.array(
        *[
            F.struct(
                F.lit(c).alias("column"),
                is_present(c).alias("present"),
                flags[c]["range"].alias("range"),
                flags[c]["iqr"].alias("iqr"),
                flags[c]["any"].alias("any"),
            )
            for c in cols
        ]
    )
    long = j.select(*keys, F.inline(items))
    agg = long.groupBy(*keys, "column").agg(
        F.count_if("present").alias("n_values"),
        F.count_if("range").alias("n_range"),
        F.count_if("iqr").alias("n_iqr"),
        F.count_if("any").alias("n_removed"),
    )
    return agg.withColumn("pct_removed", F.try_divide(100.0 * F.col("n_removed"), F.col("n_values")))
