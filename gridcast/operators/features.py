"""Lag, lead, rolling, trend and EWMA features on a regular hourly grid.

Builders return column expressions over a block window (see ``grid``), so a
whole feature table is one ``select`` and one ``Window`` node. Rolling frames
include the current row and are NULL unless all ``n`` rows exist and are
present. Row offsets equal hours because the grid is gap-free.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.operators import grid as G

PRICE_LAGS = [1, 2, 3, 24, 48, 72, 168]
DRIVER_LAGS = [1, 2, 3, 6, 12, 24, 48, 168]
ROLLING_WINDOWS = [3, 6, 12, 24, 48, 72, 168]
SHORT_WINDOWS = [24, 48, 168]
DIFF_PERIODS = [1, 2, 3, 24, 48, 72, 168]
UNIVARIATE_DIFFS = [1, 24, 168]
MOMENTUM_PERIODS = [1, 24, 168]
EWMA_SPANS = [24, 48, 168]
HORIZON = 38


def bw(keys: Sequence[str]) -> Window:
    return Window.partitionBy(*keys, "_blk").orderBy("_h")


def named(cols: dict[str, Column]) -> list[Column]:
    """The expressions of a name-to-expression mapping, aliased."""
    return [c.alias(n) for n, c in cols.items()]


def lag_columns(col: str, lags: Sequence[int], w: Window, prefix: str | None = None) -> dict[str, Column]:
    name = prefix or col
    return {f"{name}_lag_{k}h": F.lag(col, k).over(w) for k in lags}


def lead_columns(col: str, horizon: int, w: Window) -> dict[str, Column]:
    return {f"target_t{h}": F.lead(col, h).over(w) for h in range(1, horizon + 1)}


def _frame(w: Window, n: int) -> Window:
    return w.rowsBetween(-(n - 1), 0)


def _full(col: str, w: Window, n: int) -> Column:
    return F.count(col).over(_frame(w, n)) == n


def rolling_mean(col: str, w: Window, n: int) -> Column:
    return F.when(_full(col, w, n), F.avg(col).over(_frame(w, n)))


def rolling_std(col: str, w: Window, n: int) -> Column:
    return F.when(_full(col, w, n), F.stddev_samp(col).over(_frame(w, n)))


def rolling_mean_std_columns(col: str, windows: Sequence[int], w: Window) -> dict[str, Column]:
    out = {}
    for n in windows:
        out[f"rolling_mean_{n}h"] = rolling_mean(col, w, n)
        out[f"rolling_std_{n}h"] = rolling_std(col, w, n)
    return out


def difference_columns(col: str, periods: Sequence[int], w: Window, prefix: str = "price") -> dict[str, Column]:
    return {f"{prefix}_diff_{k}h": F.col(col) - F.lag(col, k).over(w) for k in periods}


def momentum_columns(col: str, periods: Sequence[int], w: Window, prefix: str = "price") -> dict[str, Column]:
    """``x[t] / x[t-k] - 1``; a zero or missing base gives NULL."""
    return {f"{prefix}_momentum_{k}h": F.try_divide(F.col(col), F.lag(col, k).over(w)) - 1.0 for k in periods}


def volatility_extremes_columns(col: str, windows: Sequence[int], w: Window, prefix: str = "price") -> dict[str, Column]:
    out = {}
    for n in windows:
        full = _full(col, w, n)
        f = _frame(w, n)
        mx = F.max(col).over(f)
        mn = F.min(col).over(f)
        out[f"volatility_{n}h"] = F.when(full, F.try_divide(F.stddev_samp(col).over(f), F.avg(col).over(f)))
        out[f"{prefix}_max_{n}h"] = F.when(full, mx)
        out[f"{prefix}_min_{n}h"] = F.when(full, mn)
        out[f"range_{n}h"] = F.when(full, mx - mn)
    return out


def rolling_quantile_columns(
    col: str, windows: Sequence[int], w: Window, qs: Sequence[float] = (0.25, 0.75), prefix: str = "price"
) -> dict[str, Column]:
    """Exact percentiles, linearly interpolated at position q*(n-1)."""
    out = {}
    for n in windows:
        for q in qs:
            out[f"{prefix}_quantile_{int(round(q * 100))}_{n}h"] = F.when(
                _full(col, w, n), F.percentile(col, q).over(_frame(w, n))
            )
    return out


def sma_trend_columns(col: str, windows: Sequence[int], w: Window) -> dict[str, Column]:
    """``(SMA(n div 4) - SMA(n)) / SMA(n)``; NULL if any part is NULL or SMA(n) is 0."""
    out = {}
    for n in windows:
        long_ = rolling_mean(col, w, n)
        short = rolling_mean(col, w, n // 4)
        out[f"trend_sma_{n}h"] = F.try_divide(short - long_, long_)
    return out


def horizon_lag_set(h: int) -> list[int]:
    """Lags 1, 2, 3, the target's hour on the previous day (-h mod 24) and week (168 - h), without 0 or repeats."""
    out = []
    for k in (1, 2, 3, (-h) % 24, 168 - h):
        if k > 0 and k not in out:
            out.append(k)
    return out


def horizon_lag_pairs(horizons: Sequence[int]) -> list[tuple[int, int]]:
    return [(h, k) for h in horizons for k in horizon_lag_set(h)]


def horizon_aligned_lags(g: DataFrame, keys: Sequence[str], col: str, horizons: Sequence[int]) -> DataFrame:
    """Long rows (keys, ts, horizon, lag, value): each horizon's aligned lags of ``col``."""
    w = bw(keys)
    pairs = horizon_lag_pairs(horizons)
    lags = sorted({k for _, k in pairs})
    wide = g.select("*", *[F.lag(col, k).over(w).alias(f"_lag{k}") for k in lags])
    items = F.array(
        *[
            F.struct(F.lit(h).alias("horizon"), F.lit(k).alias("lag"), F.col(f"_lag{k}").alias("value"))
            for h, k in pairs
        ]
    )
    return G.own_rows(wide).select(*keys, "ts", F.inline(items))


def ewma(g: DataFrame, keys: Sequence[str], col: str, spans: Sequence[int], block: int) -> DataFrame:
    """Adjusted exponentially weighted mean of present values, exact over the whole history.

    For span s, ``r = 1 - 2/(s+1)`` and the value at row t is
    ``sum(r^(t-i) x[i]) / sum(r^(t-i))`` over present rows i <= t; missing rows add
    nothing but still age the weights. Each block keeps running sums scaled to
    its own start; a table with one row per block carries the decayed totals of
    all earlier blocks. ``g`` is a block grid with the same ``block`` size;
    own rows are returned with ``trend_ema_{s}h`` added.
    """
    keys = list(keys)
    own = G.own_rows(g)
    w = Window.partitionBy(*keys, "_blk").orderBy("_h").rowsBetween(Window.unboundedPreceding, 0)
    start = F.col("_blk") * block
    present = F.col(col).isNotNull()
    cols = []
    summaries = []
    for s in spans:
        r = 1.0 - 2.0 / (s + 1.0)
        if block * -math.log(r) > 650:
            raise ValueError(f"block of {block} rows is too long for span {s}")
        up = F.pow(F.lit(r), -(F.col("_h") - start))
        cols += [
            F.sum(F.when(present, F.col(col) * up).otherwise(0.0)).over(w).alias(f"_a{s}"),
            F.sum(F.when(present, up).otherwise(0.0)).over(w).alias(f"_b{s}"),
        ]
        down = F.pow(F.lit(r), start + block - 1 - F.col("_h"))
        summaries += [
            F.sum(F.when(present, F.col(col) * down).otherwise(0.0)).alias(f"_ys{s}"),
            F.sum(F.when(present, down).otherwise(0.0)).alias(f"_yw{s}"),
        ]
    local = own.select("*", *cols)
    summary = own.groupBy(*keys, "_blk").agg(*summaries)
    prior = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carry_cols = []
    for s in spans:
        rho = (1.0 - 2.0 / (s + 1.0)) ** block
        items = F.collect_list(F.struct("_blk", F.col(f"_ys{s}").alias("ys"), F.col(f"_yw{s}").alias("yw"))).over(prior)
        folded = F.aggregate(
            F.array_sort(items),
            F.struct(F.lit(0.0).alias("s"), F.lit(0.0).alias("w")),
            lambda acc, e: F.struct((acc["s"] * rho + e["ys"]).alias("s"), (acc["w"] * rho + e["yw"]).alias("w")),
        )
        carry_cols += [folded["s"].alias(f"_cs{s}"), folded["w"].alias(f"_cw{s}")]
    carries = summary.select(*keys, "_blk", *carry_cols)
    joined = local.join(carries, [*keys, "_blk"], "left")
    out = []
    for s in spans:
        r = 1.0 - 2.0 / (s + 1.0)
        age = F.col("_h") - start
        num = F.coalesce(F.col(f"_cs{s}"), F.lit(0.0)) * F.pow(F.lit(r), age + 1) + F.pow(F.lit(r), age) * F.col(f"_a{s}")
        den = F.coalesce(F.col(f"_cw{s}"), F.lit(0.0)) * F.pow(F.lit(r), age + 1) + F.pow(F.lit(r), age) * F.col(f"_b{s}")
        out.append(F.when(den > 0, num / den).alias(f"trend_ema_{s}h"))
    helper = [c for c in joined.columns if c.startswith(("_a", "_b", "_cs", "_cw")) and c not in ("_blk",)]
    return joined.select(*[c for c in joined.columns if c not in helper], *out)
