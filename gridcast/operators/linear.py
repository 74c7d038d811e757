"""Direct and recursive linear forecasters built on grouped least squares.

- Direct models fit one regression per (series, horizon) on features taken at
  the forecast origin, labelled with the price h hours later.
- Rolling refits (folds, window sweeps) aggregate Gram sums per day and per
  (series, horizon), take running totals over days, and get every window's
  Gram matrix as the difference of two running totals, so a row is summed once
  however many windows contain it.
- Autoregressions fit on lagged prices and forecast recursively, feeding each
  prediction back as the newest lag, with ``aggregate`` over the coefficient array.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridcast.functions.timecols import shift
from gridcast.operators import gram
from gridcast.operators.gram import complete


def long_by_horizon(df: DataFrame, keys: Sequence[str], horizons: Sequence[int], extra: dict[int, dict[str, Column]] | None = None) -> DataFrame:
    """One row per (origin row, horizon) with ``label = target_t{h}``; per-horizon columns from ``extra``."""
    extra = extra or {}
    names = sorted({n for cols in extra.values() for n in cols})
    items = []
    for h in horizons:
        fields = [F.lit(h).alias("horizon"), F.col(f"target_t{h}").alias("label")]
        fields += [extra.get(h, {}).get(n, F.lit(None).cast("double")).cast("double").alias(n) for n in names]
        items.append(F.struct(*fields))
    keep = [c for c in df.columns if not c.startswith("target_t")]
    return df.select(*keep, F.inline(F.array(*items)))


def direct_fit_predict(
    long: DataFrame, keys: Sequence[str], features: Sequence[str], split: str = "split", with_train: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Fits ``label ~ features`` per (keys, horizon) on train rows and predicts.

    Returns (forecasts, coefficients). Forecast rows are origins with all
    inputs and the label present: test rows, plus train rows when ``with_train``.
    """
    keys = list(keys)
    groups = [*keys, "horizon"]
    ok = complete([*features, "label"])
    train = long.filter((F.col(split) == "train") & ok)
    coefs = gram.fit(train, groups, features, "label")
    scored = long.filter(ok if with_train else (ok & (F.col(split) == "test")))
    pred = scored.join(coefs.select(*groups, "coef"), groups).withColumn("predicted", gram.predict("coef", features))
    out = pred.select(
        *keys,
        F.col("ts").alias("origin"),
        shift("ts", hours=F.col("horizon")).alias("target_ts"),
        F.col("horizon").cast("int").alias("horizon"),
        "predicted",
        F.col("label").alias("actual"),
        split,
    )
    return out, coefs


def coefficient_importance(coefs: DataFrame, keys: Sequence[str], names: Sequence[str] | dict[int, Sequence[str]]) -> DataFrame:
    """``|coefficient|`` per feature (intercept excluded); ``names`` may differ per horizon."""
    keys = list(keys)
    exploded = coefs.select(*keys, "horizon", F.posexplode("coef").alias("_pos", "_c")).filter(F.col("_pos") > 0)
    if isinstance(names, dict):
        mapping = F.create_map(
            *[x for h, ns in names.items() for i, n in enumerate(ns) if n for x in (F.lit(f"{h}:{i + 1}"), F.lit(n))]
        )
        feat = mapping[F.concat_ws(":", F.col("horizon").cast("string"), F.col("_pos").cast("string"))]
    else:
        feat = F.element_at(F.array(*[F.lit(n) for n in names]), F.col("_pos").cast("int"))
    return exploded.select(*keys, F.col("horizon").cast("int").alias("horizon"), feat.alias("feature"), F.abs("_c").alias("importance")).filter(
        F.col("feature").isNotNull()
    )


def day_gram_prefix(long: DataFrame, keys: Sequence[str], features: Sequence[str], day: Column) -> DataFrame:
    """Running Gram totals per (keys, horizon) over day buckets.

    ``day`` numbers the bucket of each row. Output rows (keys, horizon, _day,
    n, g0_0..., b..., yty) hold totals over all buckets ``<= _day``; every
    bucket between a key's first and last is present.
    """
    keys = list(keys)
    groups = [*keys, "horizon"]
    rows = long.filter(complete([*features, "label"])).withColumn("_day", day)
    a = [F.lit(1.0)] + [F.col(c).cast("double") for c in features]
    p1 = len(a)
    names = ["n", "yty"] + [f"g{i}_{j}" for i in range(p1) for j in range(i, p1)] + [f"b{i}" for i in range(p1)]
    aggs = [F.count(F.lit(1)).cast("double").alias("n"), F.sum(F.col("label") * F.col("label")).alias("yty")]
    aggs += [F.sum(a[i] * a[j]).alias(f"g{i}_{j}") for i in range(p1) for j in range(i, p1)]
    aggs += [F.sum(a[i] * F.col("label")).alias(f"b{i}") for i in range(p1)]
    daily = rows.groupBy(*groups, "_day").agg(*aggs)
    span = daily.groupBy(*groups).agg(F.min("_day").alias("_lo"), F.max("_day").alias("_hi"))
    spine = span.select(*groups, F.explode(F.sequence("_lo", "_hi")).alias("_day"))
    dense = spine.join(daily, [*groups, "_day"], "left").fillna(0.0, subset=names)
    run = Window.partitionBy(*groups).orderBy("_day").rowsBetween(Window.unboundedPreceding, 0)
    return dense.select(*groups, "_day", *[F.sum(c).over(run).alias(c) for c in names])


def window_stats(prefix: DataFrame, windows: DataFrame, keys: Sequence[str], p1: int, start: str, end: str, tag: Sequence[str]) -> DataFrame:
    """Gram statistics over day buckets ``[start, end)`` for each row of ``windows``
    (keys, horizon, tag..., start, end) as ``P(end - 1) - P(start - 1)``, in the
    layout of ``gram.gram_stats``."""
    keys = list(keys)
    groups = [*keys, "horizon"]
    names = ["n", "yty"] + [f"g{i}_{j}" for i in range(p1) for j in range(i, p1)] + [f"b{i}" for i in range(p1)]
    bounds = prefix.groupBy(*groups).agg(F.min("_day").alias("_lo"), F.max("_day").alias("_hi"))
    w = windows.join(bounds, groups)
    w = w.withColumns(
        {
            "_qe": F.least(F.col(end) - 1, F.col("_hi")),
            "_qs": F.least(F.col(start) - 1, F.col("_hi")),
        }
    )
    pe = prefix.select(*groups, F.col("_day").alias("_qe"), *[F.col(c).alias(f"e_{c}") for c in names])
    ps = prefix.select(*groups, F.col("_day").alias("_qs"), *[F.col(c).alias(f"s_{c}") for c in names])
    j = w.join(pe, [*groups, "_qe"], "left").join(ps, [*groups, "_qs"], "left")

    def diff(c):
        e = F.when(F.col("_qe") < F.col("_lo"), F.lit(0.0)).otherwise(F.coalesce(F.col(f"e_{c}"), F.lit(0.0)))
        s = F.when(F.col("_qs") < F.col("_lo"), F.lit(0.0)).otherwise(F.coalesce(F.col(f"s_{c}"), F.lit(0.0)))
        return e - s

    xtx = F.array(*[diff(f"g{min(i, k)}_{max(i, k)}") for i in range(p1) for k in range(p1)])
    xty = F.array(*[diff(f"b{i}") for i in range(p1)])
    return j.select(*groups, *tag, diff("n").cast("bigint").alias("n"), xtx.alias("xtx"), xty.alias("xty"), diff("yty").alias("yty"))


def ar_recursion(coef: str, history: str, steps: int) -> Column:
    """Predictions for steps 1..``steps`` of an AR model with intercept.

    ``history`` holds the latest values first (lag 1, lag 2, ...); each
    prediction becomes the newest lag of the next step.
    """
    p = F.size(coef) - 1

    def step(acc, _s):
        hist = F.slice(F.concat(F.reverse(acc), F.col(history)), 1, p)
        lags = F.slice(F.col(coef), 2, p)
        value = F.element_at(F.col(coef), 1) + F.aggregate(F.zip_with(lags, hist, lambda c, x: c * x), F.lit(0.0), lambda a, b: a + b)
        return F.concat(acc, F.array(value))

    return F.aggregate(F.sequence(F.lit(1), F.lit(steps)), F.array().cast("array<double>"), step)


def contiguous_fold(pos: Column, n: Column, folds: int) -> Column:
    """0-based fold of 1-based row ``pos`` out of ``n`` when rows are cut into ``folds`` contiguous
    parts, the first ``n % folds`` parts one row longer (the usual unshuffled k-fold split)."""
    i = pos - 1
    q = F.floor(n / folds)
    r = n - q * folds
    big = r * (q + 1)
    return F.when(i < big, F.floor(i / (q + 1))).otherwise(r + F.floor((i - big) / F.greatest(q, F.lit(1)))).cast("int")


def _rfe_solver():
    """Executor-side numpy steps of recursive feature elimination, built as a closure so executors need only numpy."""

    def standardiser(g: np.ndarray, n: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Means, scales (population deviation, 1 where it vanishes) and the map ``[1, x] -> [1, z]``."""
        m = g[0, 1:] / n
        var = np.maximum(np.diag(g)[1:] / n - m * m, 0.0)
        s = np.sqrt(var)
        s[s <= 1e-12 * np.maximum(np.abs(m), 1.0)] = 1.0
        t = np.eye(g.shape[0])
        t[0, 1:] = -m / s
        t[np.arange(1, g.shape[0]), np.arange(1, g.shape[0])] = 1.0 / s
        return m, s, t

    def fit(g: np.ndarray, b: np.ndarray, active: list[int]) -> np.ndarray:
        """Minimum-norm least squares from a symmetric block of the normal equations."""
        idx = [0] + [j + 1 for j in active]
        w, v = np.linalg.eigh(g[np.ix_(idx, idx)])
        top = w.max() if w.size else 0.0
        inv = np.where(w > 1e-12 * top, 1.0 / np.where(w > 0, w, 1.0), 0.0) if top > 0 else np.zeros_like(w)
        return v @ (inv * (v.T @ b[idx]))

    def eliminate(g: np.ndarray, b: np.ndarray, p: int):
        """Fits for every size p..1, dropping the smallest |coefficient| each step.
        Yields (active features, coefficients) and finally the removal order."""
        active = list(range(p))
        order = []
        fits = []
        while active:
            beta = fit(g, b, active)
            fits.append((list(active), beta))
            drop = int(np.argmin(np.abs(beta[1:])))
            order.append(active.pop(drop))
        return fits, order

    def sse(g: np.ndarray, b: np.ndarray, yty: float, active: list[int], beta: np.ndarray) -> float:
        idx = [0] + [j + 1 for j in active]
        gs, bs = g[np.ix_(idx, idx)], b[idx]
        return float(yty - 2.0 * beta @ bs + beta @ gs @ beta)

    def run(parts: list[dict], p: int) -> dict:
        p1 = p + 1
        mats = [(np.asarray(d["xtx"], float).reshape(p1, p1), np.asarray(d["xty"], float), float(d["yty"]), float(d["n"])) for d in parts]
        g = sum(m[0] for m in mats)
        b = sum(m[1] for m in mats)
        yty = sum(m[2] for m in mats)
        n = sum(m[3] for m in mats)
        mean, scale, t = standardiser(g, n)
        z = [(t.T @ gm @ t, t.T @ bm, ym, nm) for gm, bm, ym, nm in mats]
        gz, bz = t.T @ g @ t, t.T @ b
        cv = np.zeros(p)
        used = 0
        for k, (gk, bk, yk, nk) in enumerate(z):
            if nk <= 0 or len(z) < 2:
                continue
            fits, _ = eliminate(gz - gk, bz - bk, p)
            for active, beta in fits:
                cv[len(active) - 1] += sse(gk, bk, yk, active, beta) / nk
            used += 1
        cv = cv / max(used, 1)
        size = int(np.argmin(cv)) + 1 if used else p
        fits, order = eliminate(gz, bz, p)
        active, beta_z = next((a, bb) for a, bb in fits if len(a) == size)
        coef = np.zeros(p1)
        for j, c in zip(active, beta_z[1:]):
            coef[j + 1] = c / scale[j]
        coef[0] = beta_z[0] - float(np.sum(coef[1:] * mean))
        return {"n": int(n), "n_selected": size, "coef": coef.tolist(), "elimination": [int(j) for j in order], "cv_mse": cv.tolist() if used else None}

    return run


def rfe_fit(train: DataFrame, keys: Sequence[str], features: Sequence[str], fold: str = "fold") -> DataFrame:
    """Linear regression with recursive feature elimination chosen by k-fold validation, per (keys, horizon).

    Inputs are standardised with the training rows' mean and population
    deviation. Inside each fold the elimination refits on the other folds and
    drops the smallest standardised coefficient one at a time; each feature
    count is scored by the mean squared error on the held-out fold, averaged
    over folds, and the count with the lowest error (the smaller on ties) is
    refitted on all training rows. Only one Gram matrix per (keys, horizon,
    fold) is computed from the rows; every fit along the way solves a block of
    those small matrices on an executor.

    Output per (keys, horizon): ``n``, ``n_selected``, ``coef`` (intercept
    first, on the raw inputs, zero for dropped inputs), ``elimination`` (input
    indices in the order removed on all training rows) and ``cv_mse`` (mean
    validation error by feature count, index 0 for one feature).
    """
    keys, features = list(keys), list(features)
    groups = [*keys, "horizon"]
    stats = gram.gram_stats(train, [*groups, fold], features, "label")
    packed = stats.groupBy(*groups).agg(F.collect_list(F.struct(F.col(fold).alias("fold"), "n", "xtx", "xty", "yty")).alias("_parts"))
    # Each group costs hundreds of small solves, so groups are spread over all
    # task slots instead of being coalesced into a few partitions.
    packed = packed.repartition(train.sparkSession.sparkContext.defaultParallelism, *groups)
    key_fields = [f for f in stats.schema.fields if f.name in groups]
    schema = T.StructType(
        key_fields
        + [
            T.StructField("n", T.LongType()),
            T.StructField("n_selected", T.IntegerType()),
            T.StructField("coef", T.ArrayType(T.DoubleType())),
            T.StructField("elimination", T.ArrayType(T.IntegerType())),
            T.StructField("cv_mse", T.ArrayType(T.DoubleType())),
        ]
    )
    run = _rfe_solver()
    p = len(features)

    def apply(batches):
        for pdf in batches:
            rows = []
            for d in pdf.to_dict("records"):
                parts = sorted((x if isinstance(x, dict) else x.asDict() for x in d["_parts"]), key=lambda x: x["fold"])
                rows.append({**{c: d[c] for c in groups}, **run(parts, p)})
            yield pd.DataFrame(rows, columns=[f.name for f in schema.fields])

    return packed.mapInPandas(apply, schema)
