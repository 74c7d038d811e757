"""Boosted-tree forecasting jobs on the multivariate feature table.

Inputs are the feature columns of the multivariate table at the origin. Train origins lie before
the cut (30 days before each series' last timestamp) and test origins at or after it. There is one
model for each series and horizon. Rows with missing inputs teach, too; forecasts need all inputs.
Without train origins the jobs return no rows.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.functions.timecols import DEFAULT_TZ, shift
from gridcast.operators import clean as CL
from gridcast.operators import evaluate as E
from gridcast.operators import series_models as M
from gridcast.operators import trees as T
from gridcast.operators import tuning as TU
from gridcast.plans import tables as TB
from gridcast.session import work_dir
from gridcast.sources.tables import read_panel

KEYS = TB.KEYS
KEY = KEYS[0]
HORIZONS = TB.HORIZONS
FORECAST = "origin timestamp, horizon int, predicted double, actual double"


def split_table(spark: SparkSession, data_dir: str, tz: str = DEFAULT_TZ, panel: DataFrame | None = None) -> DataFrame:
    """The multivariate feature table with ``split``, written once to the shared checkpoint folder.

    Every model fit reads these rows instead of recomputing the feature windows. ``panel`` replaces the stored one.
    """
    work_dir(spark)
    panel = read_panel(spark, data_dir) if panel is None else panel
    return TB.with_split(TB.multivariate_table(spark, data_dir, tz, drop_incomplete=False, panel=panel), panel).checkpoint()


def _forecast_rows(found: DataFrame, *more: str) -> DataFrame:
    target = shift("origin", hours=F.col("horizon")).alias("target_ts")
    return found.select(KEY, "origin", target, "horizon", "predicted", "actual", *more)


def _tested(series: M.Series, h: int) -> np.ndarray:
    """Test rows with all inputs and the target."""
    return ~series.train & series.complete & series.label(h)[1]


def point_forecasts(table: DataFrame, horizons: Sequence[int] = HORIZONS, settings: T.Settings = M.POINT) -> DataFrame:
    """Squared-error forecasts of the test rows of a feature table with ``split``."""

    def fit(series: M.Series, h: int):
        if model := M.point(series, h, settings):
            yield series.rows(h, _tested(series, h), predicted=model[1])

    return _forecast_rows(M.fit_each(table, KEY, TB.feature_columns(table), list(horizons), fit, FORECAST))


def boosted_forecast(spark: SparkSession, data_dir: str, settings: T.Settings = M.POINT, tz: str = DEFAULT_TZ) -> DataFrame:
    """Direct squared-error boosted-tree forecasts 1..38 hours ahead."""
    return point_forecasts(split_table(spark, data_dir, tz), settings=settings)


def _gains(table: DataFrame, horizons: Sequence[int], settings: T.Settings) -> DataFrame:
    features = TB.feature_columns(table)

    def fit(series: M.Series, h: int):
        if model := M.point(series, h, settings):
            total = np.zeros(len(features))
            for (tree,) in model[0]:
                np.add.at(total, tree.feature, tree.gain)
            share = total / total.sum() if total.any() else total
            yield {"horizon": np.full(len(features), h), "feature": np.array(features, object), "importance": share}

    return M.fit_each(table, KEY, features, list(horizons), fit, "horizon int, feature string, importance double")


def gain_importance(spark: SparkSession, data_dir: str, settings: T.Settings = M.POINT, tz: str = DEFAULT_TZ) -> DataFrame:
    """Each input's share of the split gain of the boosted models, per series and horizon."""
    return _gains(split_table(spark, data_dir, tz), HORIZONS, settings)


def select_top_features(spark: SparkSession, data_dir: str, k: int = 100, settings: T.Settings = M.POINT, tz: str = DEFAULT_TZ) -> DataFrame:
    """The complete feature rows narrowed to the k inputs with most gain in first fits one hour ahead, with all targets.

    Gains are averaged over the series, so that all rows have the same columns.
    """
    table = split_table(spark, data_dir, tz)
    ranked = _gains(table, [1], settings).groupBy("feature").agg(F.avg("importance").alias("gain"))
    # One row for each input at most.
    chosen = [r.feature for r in ranked.orderBy(F.desc("gain"), "feature").limit(k).collect()]
    targets = [f"target_t{h}" for h in HORIZONS]
    rows = CL.drop_incomplete(table, [*TB.feature_columns(table), *targets])
    return rows.select(*KEYS, "ts", F.array(*[F.lit(c) for c in chosen]).cast("array<string>").alias("selected"), *chosen, *targets)


def feature_set_ablation(spark: SparkSession, data_dir: str, horizons=HORIZONS, settings: T.Settings = M.POINT, tz: str = DEFAULT_TZ) -> DataFrame:
    """Boosted forecasts on each named feature set; RMSE and spread of predictions per series, set and horizon."""
    table = split_table(spark, data_dir, tz)
    features = TB.feature_columns(table)
    sets = {name: [i for i, f in enumerate(features) if TB.in_feature_set(name, f)] for name in TB.FEATURE_SETS}

    def fit(series: M.Series, task: tuple[str, int]):
        name, h = task
        part = series.only(sets[name], M.ANCHOR in [features[i] for i in sets[name]])
        if model := M.point(part, h, settings):
            rows = part.rows(h, _tested(part, h), predicted=model[1])
            yield rows | {"feature_set": np.full(len(rows["actual"]), name, object)}

    tasks = [(name, h) for h in horizons for name in sets]
    found = M.fit_each(table, KEY, features, tasks, fit, "feature_set string, horizon int, predicted double, actual double")
    error = F.col("predicted") - F.col("actual")
    return found.groupBy(KEY, "feature_set", "horizon").agg(
        F.count("*").alias("n"), F.sqrt(F.avg(error * error)).alias("rmse"), F.stddev_pop("predicted").alias("std_predicted")
    )


def quantile_forecast(
    spark: SparkSession, data_dir: str, quantiles=(0.05, 0.5, 0.95), settings: T.Settings = M.SPREAD, tz: str = DEFAULT_TZ
) -> DataFrame:
    """Boosted pinball-loss forecasts at rising ``quantiles``, by default q05, q50 and q95; ``predicted`` is the middle one."""
    names = [f"q{round(q * 100):02d}" for q in quantiles]
    table = split_table(spark, data_dir, tz)

    def fit(series: M.Series, h: int):
        found = M.quantiles(series, h, np.array(quantiles), settings)
        if found is not None:
            columns = {n: found[:, i] for i, n in enumerate(names)}
            yield series.rows(h, _tested(series, h), predicted=columns[names[len(names) // 2]], **columns)

    columns = ", ".join([FORECAST, *[f"{n} double" for n in names]])
    return _forecast_rows(M.fit_each(table, KEY, TB.feature_columns(table), HORIZONS, fit, columns), *names)


def _gaussian_model(series: M.Series, h: int, settings: T.Settings) -> tuple[list[list[T.Tree]], np.ndarray] | None:
    weight = (series.train & series.label(h)[1]).astype(float)
    return M.last(M.gaussian(series, h, weight, settings)) if weight.any() else None


def gaussian_forecast(spark: SparkSession, data_dir: str, settings: T.Settings = M.SPREAD, tz: str = DEFAULT_TZ) -> DataFrame:
    """Boosted Gaussian forecasts: a mean and a standard deviation fitted jointly by their likelihood."""
    table = split_table(spark, data_dir, tz)

    def fit(series: M.Series, h: int):
        if model := _gaussian_model(series, h, settings):
            yield series.rows(h, _tested(series, h), predicted=model[1][:, 0], predicted_std=np.exp(model[1][:, 1]))

    columns = FORECAST + ", predicted_std double"
    return _forecast_rows(M.fit_each(table, KEY, TB.feature_columns(table), HORIZONS, fit, columns), "predicted_std")


def shapley_importance(spark: SparkSession, data_dir: str, settings: T.Settings = M.SPREAD, tz: str = DEFAULT_TZ) -> DataFrame:
    """Mean absolute Shapley value of each input for the Gaussian model's mean, per series and horizon.

    Values are exact, with the test rows of the series and horizon as background, and add up to each forecast
    minus the mean forecast.
    """
    table = split_table(spark, data_dir, tz)
    features = TB.feature_columns(table)

    def fit(series: M.Series, h: int):
        rows = _tested(series, h)
        if rows.any() and (model := _gaussian_model(series, h, settings)):
            values = T.shapley([mean for mean, _ in model[0]], series.levels[rows])
            y, known = series.label(h)
            _, slope = series.line(y, (series.train & known).astype(float))
            if slope:
                line = slope * series.anchor[rows]
                values[:, features.index(M.ANCHOR)] += line - line.mean()
            yield {"horizon": np.full(len(features), h), "feature": np.array(features, object), "importance": np.abs(values).mean(axis=0)}

    return M.fit_each(table, KEY, features, HORIZONS, fit, "horizon int, feature string, importance double")


def gaussian_interval(spark: SparkSession, data_dir: str, level: int = 90, tz: str = DEFAULT_TZ) -> DataFrame:
    """Symmetric intervals ``mean -/+ z*std`` of the Gaussian forecasts (z = 1.28, 1.645, 1.96 for 80, 90, 95%)."""
    return E.gaussian_interval(gaussian_forecast(spark, data_dir, tz=tz), level)


def interval_metrics(spark: SparkSession, data_dir: str, level: int = 90, tz: str = DEFAULT_TZ) -> DataFrame:
    """Coverage (percent of actuals inside) and mean width of the 90% Gaussian intervals per series and horizon."""
    return E.interval_metrics(gaussian_interval(spark, data_dir, level, tz), [*KEYS, "horizon"])


def bootstrap_interval(
    spark: SparkSession, data_dir: str, n_models: int = 20, alpha: float = 0.1, settings: T.Settings = M.BAGGED, tz: str = DEFAULT_TZ
) -> DataFrame:
    """Mean forecast of ``n_models`` boosted models fitted on resampled train rows, with a residual-percentile band.

    ``lower`` and ``upper`` add the alpha/2 and 1 - alpha/2 percentiles of the model's train errors to the forecast.
    """
    table = split_table(spark, data_dir, tz)

    def fit(series: M.Series, h: int):
        if found := M.bagged(series, h, n_models, alpha, settings):
            mean, (low, high) = found
            yield series.rows(h, _tested(series, h), predicted=mean, lower=mean + low, upper=mean + high)

    columns = FORECAST + ", lower double, upper double"
    return _forecast_rows(M.fit_each(table, KEY, TB.feature_columns(table), HORIZONS, fit, columns), "lower", "upper")


def _best_trials(found: DataFrame, loss: str) -> DataFrame:
    rest = [c for c in found.columns if c not in (KEY, "horizon", "trial", loss)]
    best = found.groupBy(KEY, "horizon").agg(F.min(F.struct(loss, "trial", *rest)).alias("best"))
    return best.select(KEY, "horizon", *[f"best.{c}" for c in [*rest, loss]])


def tune_forecaster(
    spark: SparkSession,
    data_dir: str,
    trials: int = 30,
    space: dict[str, tuple] = TU.FORECASTER_SPACE,
    horizons: Sequence[int] = HORIZONS,
    seed: int = 7,
    slots: int = 64,
    tz: str = DEFAULT_TZ,
) -> DataFrame:
    """The drawn boosted-tree parameters with the least validation RMSE, per series and horizon.

    The default space asks for up to 4000 rounds in each of 30 trials: hours of a cluster's time. Each trial of
    each series and horizon runs by itself, in ``slots`` tasks for a series.
    """
    table = split_table(spark, data_dir, tz)
    tasks = TU.draw_trials(space, horizons, trials, seed)
    first = space["n_estimators"][0]
    columns = (
        "horizon int, trial int, max_depth int, learning_rate double, n_estimators int, min_child_weight double, "
        "subsample double, colsample double, gamma double, rmse double"
    )
    fit = lambda series, trial: TU.try_forecaster(series, trial, first, seed)
    return _best_trials(M.fit_each(table, KEY, TB.feature_columns(table), tasks, fit, columns, slots), "rmse")


def tune_gaussian(
    spark: SparkSession,
    data_dir: str,
    trials: int = 30,
    space: dict[str, tuple] = TU.GAUSSIAN_SPACE,
    horizons: Sequence[int] = (14, 24, 38),
    rounds: int = 100,
    patience: int = 20,
    folds: int = 5,
    seed: int = 123,
    slots: int = 64,
    tz: str = DEFAULT_TZ,
) -> DataFrame:
    """The drawn Gaussian-model parameters and round count with the least cross-validated negative log-likelihood (``loss``).

    Folds are successive stretches of the train rows. A trial stops when its likelihood hasn't improved for ``patience`` rounds.
    """
    table = split_table(spark, data_dir, tz)
    tasks = TU.draw_trials(space, horizons, trials, seed)
    columns = (
        "horizon int, trial int, max_depth int, learning_rate double, min_child_weight double, subsample double, "
        "colsample double, gamma double, n_rounds int, loss double"
    )
    fit = lambda series, trial: TU.try_gaussian(series, trial, rounds, patience, folds, seed)
    return _best_trials(M.fit_each(table, KEY, TB.feature_columns(table), tasks, fit, columns, slots), "loss")
