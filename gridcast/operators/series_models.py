"""Boosted-tree models for each series and horizon, fitted side by side in Spark tasks.

A series has one row an hour, so a task's rows are bounded by the time span: about 10 MB a year
with 275 inputs. Each series is dealt to several tasks, which take turns with its models, so a few
long series keep a cluster as busy as thousands. Results don't depend on how models are dealt.

All models start from a straight line on the mean price of the last day, if that is an input, since
trees can't follow prices to levels that they haven't seen.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.operators import trees as T

ANCHOR = "rolling_mean_24h"
POINT = T.Settings(rounds=100, depth=3, step=0.05, min_weight=10, rows=0.8, columns=0.3, shrink=5)
#: Shared by quantile and Gaussian models, whose tails need more rows in a leaf.
SPREAD = T.Settings(rounds=100, depth=2, step=0.03, min_weight=40, rows=0.8, columns=0.3, shrink=50)
#: Bagged models differ in rows and inputs, so each may take few inputs at a time.
BAGGED = T.Settings(rounds=100, depth=2, step=0.03, min_weight=40, columns=0.1, shrink=50)


@dataclass
class Series:
    """One series in time order, as a task sees it."""

    at: np.ndarray
    train: np.ndarray
    levels: np.ndarray
    anchor: np.ndarray
    labels: np.ndarray

    @property
    def complete(self) -> np.ndarray:
        return (self.levels > 0).all(axis=1)

    def only(self, columns: Sequence[int], anchor: bool) -> Series:
        """The series with some of its inputs."""
        line = self.anchor if anchor else np.full(len(self.at), np.nan)
        return Series(self.at, self.train, self.levels[:, list(columns)], line, self.labels)

    def label(self, h: int) -> tuple[np.ndarray, np.ndarray]:
        """Prices ``h`` hours ahead, 0 where unknown, and whether they are known."""
        y = self.labels[:, h - 1]
        known = np.isfinite(y)
        return np.where(known, y, 0), known

    def line(self, y: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, float]:
        """First scores of all rows, and their slope on the anchor, between 0 and 1."""
        mean = np.average(y, weights=weight)
        known = np.isfinite(self.anchor) & (weight > 0)
        if not known.any():
            return np.full(len(y), mean), 0.0
        x = np.where(np.isfinite(self.anchor), self.anchor - np.average(self.anchor[known], weights=weight[known]), 0)
        spread = np.sum((weight * x * x)[known])
        slope = float(np.clip(np.sum((weight * x * (y - mean))[known]) / spread, 0, 1)) if spread > 0 else 0.0
        return mean + slope * x, slope

    def rows(self, h: int, which: np.ndarray, **values: np.ndarray) -> dict[str, np.ndarray]:
        """Output columns of the rows ``which``: origin, horizon, actual and ``values``."""
        out = {"origin": self.at[which], "horizon": np.full(which.sum(), h), "actual": self.labels[which, h - 1]}
        return out | {c: v[which] for c, v in values.items()}


def fit_each(rows: DataFrame, key: str, features: Sequence[str], tasks: Sequence, fit: Callable, columns: str, slots: int = 8) -> DataFrame:
    """Runs ``fit(series, task)`` for every series of ``rows`` and every one of ``tasks``, and returns its output.

    ``rows`` has ``key``, ts, split ("train" for rows that teach), the ``features`` and target_t1, target_t2 and so on.
    ``fit`` yields dictionaries of arrays for the output ``columns`` besides the key; times are microseconds, and NaN
    becomes null. Up to ``slots`` tasks share the work of a series. Each of them gets a copy of its rows, so there are
    fewer when many series keep the cluster busy anyway.
    """
    labels = sorted((c for c in rows.columns if c.startswith("target_t")), key=lambda c: int(c[8:]))
    kinds = dict(f.split() for f in columns.split(", "))
    arrow = {f: {"string": pa.string(), "double": pa.float64()}.get(k, pa.int64()) for f, k in kinds.items()}
    width, horizons, anchor = len(features), len(labels), list(features).index(ANCHOR) if ANCHOR in features else None
    series = max(1, rows.select(key).distinct().count())
    slots = max(1, min(slots, len(tasks), -(-16 * rows.sparkSession.sparkContext.defaultParallelism // series)))

    def numbers(names: Sequence[str], kind: str):
        return F.array(*[F.coalesce(F.col(c).cast(kind), F.lit(float("nan")).cast(kind)) for c in names])

    packed = rows.select(
        key,
        F.explode(F.sequence(F.lit(0), F.lit(slots - 1))).alias("_slot"),
        F.unix_micros("ts").alias("_at"),
        (F.col("split") == "train").alias("_train"),
        numbers(features, "float").alias("_x"),
        numbers(labels, "double").alias("_y"),
    )

    def run(group: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by("_at").combine_chunks()

        def matrix(name: str, across: int) -> np.ndarray:
            return table.column(name).combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, across)

        x, y = matrix("_x", width), matrix("_y", horizons)
        train = table.column("_train").to_numpy(zero_copy_only=False).astype(bool)
        levels = T.to_levels(x, T.cut_points(x[train] if train.any() else x, 16))
        at = table.column("_at").to_numpy()
        series = Series(at, train, levels, x[:, anchor].astype(float) if anchor is not None else np.full(len(at), np.nan), y)
        found = [part for task in tasks[group[1].as_py() :: slots] for part in fit(series, task)]
        joined = {f: pa.array(np.concatenate([p[f] for p in found]) if found else [], kind, from_pandas=True) for f, kind in arrow.items()}
        size = len(next(iter(joined.values())))
        return pa.table({key: pa.array([group[0].as_py()] * size, pa.string())} | joined)

    schema = ", ".join([f"{key} string", *[f"{f} {'long' if k in ('int', 'timestamp') else k}" for f, k in kinds.items()]])
    out = packed.groupBy(key, "_slot").applyInArrow(run, schema)
    cast = {f: F.timestamp_micros(f) if k == "timestamp" else F.col(f).cast(k) for f, k in kinds.items()}
    return out.select(key, *[c.alias(f) for f, c in cast.items()])


def last(rounds: Iterable) -> tuple[list[list[T.Tree]], np.ndarray]:
    """The trees of all rounds, and the scores after the last."""
    trees, scores = [], np.zeros((0, 0))
    for grown, scores in rounds:
        trees.append(grown)
    return trees, scores


def point(series: Series, h: int, s: T.Settings, weight: np.ndarray | None = None) -> tuple[list[list[T.Tree]], np.ndarray] | None:
    """Squared-error trees and the forecasts of all rows; None if no row teaches."""
    y, known = series.label(h)
    weight = (series.train & known).astype(float) * (1 if weight is None else weight)
    if not weight.any():
        return None
    trees, f = last(T.boost(series.levels, y, weight, series.line(y, weight)[0][:, None], T.squared, s.seeded(h)))
    return trees, f[:, 0]


def gaussian(series: Series, h: int, weight: np.ndarray, s: T.Settings) -> Iterable[tuple[list[T.Tree], np.ndarray]]:
    """Rounds of trees for mean and log deviation, as ``trees.boost`` gives them. ``weight`` chooses the rows that teach."""
    y, _ = series.label(h)
    line, _ = series.line(y, weight)
    spread = max(np.sqrt(np.average((y - line) ** 2, weights=weight)), 1e-6)
    start = np.stack([line, np.full(len(y), np.log(spread))], 1)
    return T.boost(series.levels, y, weight, start, T.gaussian(spread), s.seeded(h))


def likelihood_loss(y: np.ndarray, f: np.ndarray) -> np.ndarray:
    """Negative log-likelihood of each row under mean and log deviation."""
    return f[:, 1] + (y - f[:, 0]) ** 2 * np.exp(-2 * f[:, 1]) / 2 + np.log(2 * np.pi) / 2


def time_folds(teaches: np.ndarray, folds: int) -> np.ndarray:
    """Numbers the rows that teach by ``folds`` successive stretches of about equal size; -1 elsewhere."""
    place = np.cumsum(teaches) - 1
    return np.where(teaches, place * folds // max(teaches.sum(), 1), -1)


def safe_level(q: float, days: float) -> float:
    """The level to read off ``days`` of past errors so that a new one stays inside with the odds that ``q`` promises.

    Hours of one day err alike, so whole days count. The correction vanishes with a long history.
    """
    if q == 0.5 or days < 1:
        return q
    rank = (days + 1) * q
    return float(np.clip((np.floor(rank) if q < 0.5 else np.ceil(rank)) / days, 0, 1))


def quantiles(series: Series, h: int, levels: np.ndarray, s: T.Settings, folds: int = 5) -> np.ndarray | None:
    """Rising quantile forecasts of all rows, the mean of one model per fold left out.

    Each quantile is moved by the same quantile of what the left-out rows miss it by, since trees hug the rows
    that they learn from. None if there are fewer rows than folds.
    """
    y, known = series.label(h)
    fold = time_folds(series.train & known, folds)
    if (fold >= 0).sum() < folds:
        return None
    total, missed = np.zeros((len(y), len(levels))), np.zeros((len(y), len(levels)))
    for k in range(folds):
        weight = ((fold >= 0) & (fold != k)).astype(float)
        line, _ = series.line(y, weight)
        start = line[:, None] + np.quantile((y - line)[weight > 0], levels)
        _, f = last(T.boost(series.levels, y, weight, start, T.pinball(levels), s.seeded(h, k), T.quantile_leaves(levels, s.shrink)))
        total += f / folds
        missed[fold == k] = (y[:, None] - f)[fold == k]
    days = (fold >= 0).sum() / 24
    shift = [np.quantile(missed[fold >= 0, i], safe_level(q, days)) for i, q in enumerate(levels)]
    return np.sort(total + shift, axis=1)


def bagged(series: Series, h: int, models: int, alpha: float, s: T.Settings) -> tuple[np.ndarray, np.ndarray] | None:
    """Mean forecast of models that each learn from rows drawn with replacement, and the range of its training errors.

    A row's number of draws is a seeded Poisson number, so no row is copied.
    """
    _, known = series.label(h)
    rng = np.random.default_rng(s.seeded(h, models).seed)
    fits = [point(series, h, s.seeded(k), rng.poisson(1, len(known))) for k in range(models)]
    fits = [f for f in fits if f]
    if not fits:
        return None
    mean = np.mean([f for _, f in fits], axis=0)
    errors = (series.labels[:, h - 1] - mean)[series.train & known]
    return mean, np.quantile(errors, [alpha / 2, 1 - alpha / 2])
