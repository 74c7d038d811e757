"""Regular time grids and time-blocked windows.

A window ``partitionBy(series)`` puts a whole series in one task. Here every
series is cut into fixed blocks of grid positions (``_blk``); a row is also
copied into the neighbouring blocks that need it as context for a bounded
frame (``before`` rows back, ``after`` rows ahead). Windows then run over
``partitionBy(keys, _blk)``, and only each block's own rows (``_own``) are kept.
Unbounded quantities (fills without limit, running sums, positions) are solved
per block and joined to a small table of carries, one row per block.

Grid coordinates are integers: whole hours since the epoch for hourly grids,
or dense positions 1..n for "present values only" sequences.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.functions.numeric import finite
from gridcast.functions.timecols import from_hour_index, hour_index

BLOCK = 1008  # grid positions per block: six weeks of hours


def block_size(before: int, after: int, block: int = BLOCK) -> int:
    return max(block, before, after, 1)


def block_of(idx: Column, block: int) -> Column:
    return F.floor(idx / F.lit(block)).cast("bigint")


def context_copies(df: DataFrame, idx: str, before: int, after: int, block: int) -> DataFrame:
    """Adds ``_blk`` and ``_own``: each row once in its own block, and again in the
    next block if it lies within ``before`` positions of it, and in the previous
    block if it lies within ``after`` positions of that block's end."""
    b = block_of(F.col(idx), block)
    start = b * block
    copies = F.array(
        F.struct(b.alias("_blk"), F.lit(True).alias("_own")),
        F.when(F.col(idx) >= start + block - before, F.struct((b + 1).alias("_blk"), F.lit(False).alias("_own"))),
        F.when(F.col(idx) < start + after, F.struct((b - 1).alias("_blk"), F.lit(False).alias("_own"))),
    )
    kept = F.filter(copies, lambda x: x.isNotNull())
    return df.withColumn("_copy", F.explode(kept)).select("*", "_copy._blk", "_copy._own").drop("_copy")


def block_window(keys: Sequence[str], order: str) -> Window:
    return Window.partitionBy(*keys, "_blk").orderBy(order)


def hourly_grid(
    df: DataFrame,
    keys: Sequence[str],
    cols: Sequence[str],
    ts: str = "ts",
    before: int = 0,
    after: int = 0,
    block: int = BLOCK,
    clean: bool = True,
) -> DataFrame:
    """Every UTC hour from each key's first to last hour, as rows split into blocks.

    Output columns: keys, ``_blk``, ``_own``, ``_h`` (hour index), ``ts``,
    ``_present`` (1 when the hour was in the input), then ``cols`` (NaN and
    infinities NULL when ``clean``). Repeated (key, hour) rows collapse to one.
    The frame is hash-partitioned by (keys, ``_blk``), ready for block windows.
    """
    keys = list(keys)
    block = block_size(before, after, block)
    vals = [(finite(c) if clean else F.col(c).cast("double")).alias(c) for c in cols]
    data = df.select(*keys, hour_index(ts).alias("_h"), *vals, F.lit(1).alias("_present"))
    bounds = data.groupBy(*keys).agg(F.min("_h").alias("_lo"), F.max("_h").alias("_hi"))
    blocks = bounds.select(
        *keys, "_lo", "_hi", F.explode(F.sequence(block_of(F.col("_lo"), block), block_of(F.col("_hi"), block))).alias("_blk")
    ).repartition(*keys, "_blk")
    first_h = F.greatest(F.col("_lo"), F.col("_blk") * block - before)
    last_h = F.least(F.col("_hi"), F.col("_blk") * block + block - 1 + after)
    spine = blocks.select(
        *keys,
        "_blk",
        F.explode(F.sequence(first_h, last_h)).alias("_h"),
        *[F.lit(None).cast("double").alias(c) for c in cols],
        F.lit(0).alias("_present"),
    )
    copies = context_copies(data, "_h", before, after, block).drop("_own")
    merged = (
        spine.unionByName(copies.select(*spine.columns))
        .repartition(*keys, "_blk")
        .groupBy(*keys, "_blk", "_h")
        .agg(F.max("_present").alias("_present"), *[F.max(c).alias(c) for c in cols])
    )
    own = (F.col("_h") >= F.col("_blk") * block) & (F.col("_h") < F.col("_blk") * block + block)
    return merged.select(*keys, "_blk", own.alias("_own"), "_h", from_hour_index("_h").alias("ts"), "_present", *cols)


def own_rows(df: DataFrame) -> DataFrame:
    return df.filter(F.col("_own"))


def present_sequence(
    df: DataFrame, keys: Sequence[str], col: str, ts: str = "ts", block: int = BLOCK, alias: str = "x"
) -> DataFrame:
    """The present (finite) values of ``col`` per key in time order, numbered 1..n.

    Output: keys, ``_h``, ``pos`` (1-based, dense), ``alias``. Positions come
    from per-block counts plus a running total over blocks, so no task holds a
    whole series.
    """
    keys = list(keys)
    x = (
        df.select(*keys, hour_index(ts).alias("_h"), finite(col).alias(alias))
        .filter(F.col(alias).isNotNull())
        .withColumn("_tb", block_of(F.col("_h"), block))
        .repartition(*keys, "_tb")
        .groupBy(*keys, "_tb", "_h")
        .agg(F.max(alias).alias(alias))
    )
    counts = x.groupBy(*keys, "_tb").agg(F.count(F.lit(1)).alias("_n"))
    wb = Window.partitionBy(*keys).orderBy("_tb").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, "_tb", F.coalesce(F.sum("_n").over(wb), F.lit(0)).alias("_off"))
    w = Window.partitionBy(*keys, "_tb").orderBy("_h")
    return (
        x.join(offsets, [*keys, "_tb"])
        .select(*keys, "_h", (F.col("_off") + F.row_number().over(w)).alias("pos"), alias)
    )


def sequence_blocks(
    seq: DataFrame, keys: Sequence[str], before: int = 0, after: int = 0, idx: str = "pos", block: int = BLOCK
) -> DataFrame:
    """Splits a numbered sequence into blocks with context copies, partitioned by (keys, ``_blk``)."""
    block = block_size(before, after, block)
    return context_copies(seq, idx, before, after, block).repartition(*keys, "_blk")


def neighbours(
    g: DataFrame, keys: Sequence[str], cols: Sequence[str], idx: str = "_h"
) -> DataFrame:
    """Previous and next present value of each column, without a bound on distance.

    Adds ``_pi_{c}``, ``_pv_{c}`` (grid index and value of the last present value
    at or before the row) and ``_ni_{c}``, ``_nv_{c}`` (the first at or after it).
    Works on a block-split grid: each block finds its own neighbours, and a
    table with one row per block carries the last and first present values
    across block boundaries. Only own rows are returned.
    """
    keys = list(keys)
    own = own_rows(g)
    up = Window.partitionBy(*keys, "_blk").orderBy(idx).rowsBetween(Window.unboundedPreceding, 0)

    def pair(c):
        return F.when(F.col(c).isNotNull(), F.struct(F.col(idx).alias("i"), F.col(c).alias("v")))

    def later_pair(c):
        # A frame up to the partition's end is gone through again for every row; this lead moves on row by row.
        return F.expr(f"lead(CASE WHEN `{c}` IS NOT NULL THEN struct(`{idx}` AS i, `{c}` AS v) END) IGNORE NULLS")

    local = own.select(
        "*",
        *[F.last(pair(c), ignorenulls=True).over(up).alias(f"_lp_{c}") for c in cols],
        *[F.coalesce(pair(c), later_pair(c).over(block_window(keys, idx))).alias(f"_ln_{c}") for c in cols],
    )
    summary = own.groupBy(*keys, "_blk").agg(
        *[F.max(pair(c)).alias(f"_bl_{c}") for c in cols], *[F.min(pair(c)).alias(f"_bf_{c}") for c in cols]
    )
    before = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(1, Window.unboundedFollowing)
    carries = summary.select(
        *keys,
        "_blk",
        *[F.last(f"_bl_{c}", ignorenulls=True).over(before).alias(f"_cp_{c}") for c in cols],
        *[F.first(f"_bf_{c}", ignorenulls=True).over(after).alias(f"_cn_{c}") for c in cols],
    )
    joined = local.join(carries, [*keys, "_blk"], "left")
    out = []
    for c in cols:
        p = F.coalesce(F.col(f"_lp_{c}"), F.col(f"_cp_{c}"))
        n = F.coalesce(F.col(f"_ln_{c}"), F.col(f"_cn_{c}"))
        out += [p["i"].alias(f"_pi_{c}"), p["v"].alias(f"_pv_{c}"), n["i"].alias(f"_ni_{c}"), n["v"].alias(f"_nv_{c}")]
    helper = [f"_{t}_{c}" for c in cols for t in ("lp", "ln", "cp", "cn")]
    return joined.select(*[x for x in joined.columns if x not in helper], *out)


def regularize(df: DataFrame, keys: Sequence[str], cols: Sequence[str], ts: str = "ts") -> DataFrame:
    """Gap-free hourly rows per key between its own first and last timestamp.

    Present rows keep their values (NaN and infinities NULL); inserted hours are
    all NULL.
    """
    g = hourly_grid(df, keys, cols, ts=ts)
    return own_rows(g).select(*keys, "ts", *cols)


def time_spine(bounds: DataFrame, keys: Sequence[str], start: str = "start", end: str = "end") -> DataFrame:
    """Every hourly instant of ``[start, end)`` for each row of ``bounds``.

    The hours are generated block by block after a shuffle of the (small)
    block table, so a long range is spread over tasks.
    """
    keys = list(keys)
    lo = F.ceil(F.unix_seconds(F.col(start)) / 3600).cast("bigint")
    hi = F.ceil(F.unix_seconds(F.col(end)) / 3600).cast("bigint") - 1
    b = bounds.select(*keys, lo.alias("_lo"), hi.alias("_hi")).filter(F.col("_lo") <= F.col("_hi"))
    blocks = b.select(
        *keys, "_lo", "_hi", F.explode(F.sequence(block_of(F.col("_lo"), BLOCK), block_of(F.col("_hi"), BLOCK))).alias("_blk")
    ).repartition(*keys, "_blk")
    first_h = F.greatest(F.col("_lo"), F.col("_blk") * BLOCK)
    last_h = F.least(F.col("_hi"), F.col("_blk") * BLOCK + BLOCK - 1)
    hours = blocks.select(*keys, F.explode(F.sequence(first_h, last_h)).alias("_h"))
    return hours.select(*keys, from_hour_index("_h").alias("ts"))
