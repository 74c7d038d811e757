"""Linear and autoregressive forecasting jobs, their backtests and scalers.

Forecast rows carry ``origin`` (the feature row's instant), ``target_ts =
origin + h hours``, ``horizon``, ``predicted`` and ``actual`` (the price at the
target). Direct models are fitted per (series, horizon) on origins before the
cut and scored on the origins at or after it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.session import fresh_dir
from gridcast.sources.sinks import write_forecasts, write_table
from gridcast.functions.numeric import finite
from gridcast.functions.timecols import DEFAULT_TZ, from_hour_index, hour_index, shift
from gridcast.operators import evaluate as E
from gridcast.operators import features as FT
from gridcast.operators import gram
from gridcast.operators import grid as G
from gridcast.operators import linear as L
from gridcast.operators import rolling as RL
from gridcast.plans import tables as TB
from gridcast.sources.tables import MEASURES, PRICE, read_panel

KEYS = TB.KEYS
HORIZONS = TB.HORIZONS
LAG_INPUTS = TB.CALENDAR_INPUTS + ["is_morning", "is_evening", "lag_s1", "lag_s2", "lag_s3", "lag_s4", "lag_s5"]
FORECAST_COLUMNS = ["series_id", "origin", "target_ts", "horizon", "predicted", "actual"]


def _calendar_long(spark: SparkSession, data_dir: str, tz: str, source: str = "market_panel") -> DataFrame:
    return L.long_by_horizon(TB.origin_features(spark, data_dir, tz, source=source), KEYS, HORIZONS)


def calendar_regression(spark: SparkSession, data_dir: str, tz: str = DEFAULT_TZ, source: str = "market_panel") -> DataFrame:
    """Direct least-squares forecasts 1..38 hours ahead from calendar columns at the origin."""
    out, _ = L.direct_fit_predict(_calendar_long(spark, data_dir, tz, source), KEYS, TB.CALENDAR_INPUTS)
    return out.select(*FORECAST_COLUMNS)


def lag_regression_fit(spark: SparkSession, data_dir: str, tz: str = DEFAULT_TZ, source: str = "market_panel") -> tuple[DataFrame, DataFrame]:
    extra = {h: TB.lag_slots(h) for h in HORIZONS}
    long = L.long_by_horizon(TB.origin_features(spark, data_dir, tz, source=source), KEYS, HORIZONS, extra)
    return L.direct_fit_predict(long, KEYS, LAG_INPUTS, with_train=True)


def lag_regression(spark: SparkSession, data_dir: str, tz: str = DEFAULT_TZ, source: str = "market_panel") -> DataFrame:
    """Direct forecasts from calendar columns, morning and evening flags and horizon-aligned price lags;
    in-sample (train) and out-of-sample (test) rows."""
    out, _ = lag_regression_fit(spark, data_dir, tz, source)
    return out.select(*FORECAST_COLUMNS, "split")


def lag_feature_names() -> dict[int, list[str | None]]:
    return {h: TB.CALENDAR_INPUTS + ["is_morning", "is_evening"] + TB.lag_slot_names(h) for h in HORIZONS}


def coefficient_importance(spark: SparkSession, data_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Absolute coefficient of every input of the lag regression per series and horizon."""
    _, coefs = lag_regression_fit(spark, data_dir, tz)
    return L.coefficient_importance(coefs, KEYS, lag_feature_names())


def top_features(spark: SparkSession, data_dir: str, n: int = 20, tz: str = DEFAULT_TZ) -> DataFrame:
    """The 20 largest coefficient importances per series and horizon."""
    return E.top_importances(coefficient_importance(spark, data_dir, tz), [*KEYS, "horizon"], n)


RFE_HORIZONS = (14, 24, 38)
RFE_INPUTS = [
    "hour_sin", "hour_cos", "day_of_week_sin", "day_of_week_cos", "month_sin", "month_cos",
    "is_weekend", "is_holiday", "is_morning", "is_evening",
] + [f"{PRICE}_lag_{k}h" for k in range(1, 169)]


def rfe_fit(spark: SparkSession, data_dir: str, horizons=RFE_HORIZONS, folds: int = 5, tz: str = DEFAULT_TZ) -> tuple[DataFrame, DataFrame]:
    """(long feature rows with ``split``, elimination fits per series and horizon).

    Training rows are the complete multivariate rows before the cut, numbered in
    time order per series and cut into ``folds`` contiguous validation folds.
    """
    t = TB.with_split(TB.multivariate_table(spark, data_dir, tz), read_panel(spark, data_dir))
    t = t.select(*KEYS, "ts", "split", *[F.col(c).cast("double").alias(c) for c in RFE_INPUTS], *[f"target_t{h}" for h in horizons])
    train_pos = E.row_positions(t.filter(F.col("split") == "train"), KEYS)
    t = t.join(train_pos, [*KEYS, "ts"], "left").withColumn("fold", L.contiguous_fold(F.col("pos"), F.col("n"), folds))
    long = L.long_by_horizon(t.drop("pos", "n"), KEYS, list(horizons))
    ok = L.complete([*RFE_INPUTS, "label"])
    fits = L.rfe_fit(long.filter((F.col("split") == "train") & ok), KEYS, RFE_INPUTS)
    return long.filter(ok), fits


def rfe_regression(spark: SparkSession, data_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Direct linear forecasts 14, 24 and 38 hours ahead on the standardised calendar columns and price
    lags 1..168 kept by recursive elimination with 5-fold validation; train and test rows."""
    long, fits = rfe_fit(spark, data_dir, tz=tz)
    groups = [*KEYS, "horizon"]
    pred = long.join(fits.select(*groups, "coef", "n_selected"), groups).withColumn("predicted", gram.predict("coef", RFE_INPUTS))
    return pred.select(
        *KEYS,
        F.col("ts").alias("origin"),
        shift("ts", hours=F.col("horizon")).alias("target_ts"),
        F.col("horizon").cast("int").alias("horizon"),
        "predicted",
        F.col("label").alias("actual"),
        "split",
        "n_selected",
    )


def rfe_feature_ranking(spark: SparkSession, data_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Each input's removal step in the elimination on all training rows (1 = removed first) and its
    rank: 1 for the kept inputs, then 2 for the last one removed, 3 for the one before, and so on."""
    _, fits = rfe_fit(spark, data_dir, tz=tz)
    names = F.array(*[F.lit(n) for n in RFE_INPUTS])
    p = len(RFE_INPUTS)
    x = fits.select(*KEYS, "horizon", "n_selected", F.posexplode("elimination").alias("_i", "_f"))
    step = F.col("_i") + 1
    removed = step <= F.lit(p) - F.col("n_selected")
    return x.select(
        *KEYS,
        F.col("horizon").cast("int").alias("horizon"),
        F.element_at(names, F.col("_f") + 1).alias("feature"),
        step.cast("int").alias("removal_step"),
        F.when(removed, F.lit(p) - F.col("n_selected") - step + 2).otherwise(F.lit(1)).cast("int").alias("rank"),
        (~removed).alias("selected"),
    )


def point_metrics(spark: SparkSession, data_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Accuracy of the calendar regression per series and horizon."""
    return E.point_metrics(calendar_regression(spark, data_dir, tz), [*KEYS, "horizon"])


def residual_summary(spark: SparkSession, data_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Residuals (actual - predicted) of the calendar regression summarised per series and horizon."""
    r = E.residual_rows(calendar_regression(spark, data_dir, tz))
    from gridcast.operators.profile import describe_one

    return describe_one(r, [*KEYS, "horizon"], "residual")


def widen_forecasts(spark: SparkSession, data_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Calendar-regression forecasts with one column per horizon, aligned on target time."""
    return E.widen_forecasts(calendar_regression(spark, data_dir, tz), KEYS, HORIZONS)


def _fold_table(spark: SparkSession, data_dir: str, window_days: int, step_days: int, test_days: int) -> DataFrame:
    panel = read_panel(spark, data_dir)
    return E.rolling_folds(panel, KEYS, window_days=window_days, step_days=step_days, test_days=test_days)


def rolling_folds(spark: SparkSession, data_dir: str, window_days: int = 365, step_days: int = 7, test_days: int = 7) -> DataFrame:
    """Sliding folds per series with their train and test bounds and row counts."""
    panel = read_panel(spark, data_dir)
    folds = E.rolling_folds(panel, KEYS, window_days=window_days, step_days=step_days, test_days=test_days)
    return E.count_fold_rows(folds, panel, KEYS).select(
        *KEYS, "fold", "train_start", "train_end", "test_start", "test_end", "n_train", "n_test"
    )


def _backtest(spark: SparkSession, data_dir: str, window_days: int, step_days: int, test_days: int, tz: str) -> tuple[DataFrame, DataFrame]:
    """Calendar regression refitted per fold: Gram totals between fold bounds, one difference per fold.

    Test rows meet their fold's coefficients before they are repeated for each horizon, so that few rows are shuffled.
    """
    panel = read_panel(spark, data_dir)
    first = panel.groupBy(*KEYS).agg(F.min("ts").alias("_start"))
    origins = TB.origin_features(spark, data_dir, tz).join(first, KEYS).withColumn(
        "_d", F.floor((F.unix_seconds("ts") - F.unix_seconds("_start")) / 86400).cast("bigint")
    )

    def bucket(day: Column) -> Column:
        """Training windows that began plus those that ended by ``day``: all days between two bounds share a bucket."""
        return (F.floor(day / step_days) + F.floor((day - window_days) / step_days)).cast("bigint")

    long = L.long_by_horizon(origins, KEYS, HORIZONS)
    prefix = L.day_gram_prefix(long, KEYS, TB.CALENDAR_INPUTS, bucket(F.col("_d")))
    folds = E.rolling_folds(panel, KEYS, window_days=window_days, step_days=step_days, test_days=test_days)
    fw = folds.select(
        *KEYS,
        "fold",
        bucket(F.col("fold") * step_days).alias("_ws"),
        bucket(F.col("fold") * step_days + window_days).alias("_we"),
        F.explode(F.sequence(F.lit(1), F.lit(FT.HORIZON))).alias("horizon"),
    )
    p1 = len(TB.CALENDAR_INPUTS) + 1
    stats = L.window_stats(prefix, fw, KEYS, p1, "_ws", "_we", ["fold"])
    coefs = gram.solve(stats, [*KEYS, "horizon", "fold"], min_rows=1)
    last = folds.groupBy(*KEYS).agg(F.max("fold").alias("_last"))
    labels = F.array(*[f"target_t{h}" for h in HORIZONS]).alias("_labels")
    test = origins.filter(L.complete(TB.CALENDAR_INPUTS)).select(*KEYS, "ts", "_d", *TB.CALENDAR_INPUTS, labels).join(last, KEYS)
    lo = F.greatest(F.floor((F.col("_d") - window_days - test_days) / step_days) + 1, F.lit(0))
    hi = F.least(F.floor((F.col("_d") - window_days) / step_days), F.col("_last"))
    test = test.filter(lo <= hi).withColumn("fold", F.explode(F.sequence(lo.cast("int"), hi.cast("int"))))
    pred = test.join(coefs.select(*KEYS, "horizon", "fold", "coef"), [*KEYS, "fold"])
    pred = pred.withColumn("label", F.get("_labels", F.col("horizon") - 1)).filter(L.complete(["label"]))
    out = pred.select(
        *KEYS,
        F.col("ts").alias("origin"),
        shift("ts", hours=F.col("horizon")).alias("target_ts"),
        F.col("horizon").cast("int").alias("horizon"),
        gram.predict("coef", TB.CALENDAR_INPUTS).alias("predicted"),
        F.col("label").alias("actual"),
        F.col("fold").cast("int").alias("fold"),
    )
    return out, coefs


def rolling_backtest(
    spark: SparkSession,
    data_dir: str,
    window_days: int = 365,
    step_days: int = 7,
    test_days: int = 7,
    out_dir: str | None = None,
    tz: str = DEFAULT_TZ,
) -> DataFrame:
    """Calendar regression refitted on every sliding fold and scored on its test week.

    The forecasts are written partitioned by horizon, and the per-fold metrics beside
    them, to ``out_dir`` or a new folder of the session's work folder.
    """
    out, _ = _backtest(spark, data_dir, window_days, step_days, test_days, tz)
    out_dir = out_dir or fresh_dir(spark, "backtest")
    write_forecasts(out, f"{out_dir}/forecasts")
    stored_forecasts = spark.read.schema(out.schema).parquet(f"{out_dir}/forecasts").select(*out.columns)
    write_table(E.point_metrics(stored_forecasts, [*KEYS, "fold", "horizon"]), f"{out_dir}/fold_metrics")
    return stored_forecasts


def fold_metrics(spark: SparkSession, data_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Accuracy of each fold and horizon of the rolling backtest."""
    return E.point_metrics(rolling_backtest(spark, data_dir, tz=tz), [*KEYS, "fold", "horizon"])


def fold_summary(spark: SparkSession, data_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Mean and population deviation across folds of RMSE, SMAPE and R-squared per horizon."""
    return E.fold_summary(fold_metrics(spark, data_dir, tz), [*KEYS, "horizon"])


def mean_importance(spark: SparkSession, data_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Mean absolute coefficient of each calendar input across the backtest folds."""
    _, coefs = _backtest(spark, data_dir, 365, 7, 7, tz)
    per_fold = coefs.select(*KEYS, "horizon", "fold", F.posexplode("coef").alias("_pos", "_c")).filter(F.col("_pos") > 0)
    names = F.array(*[F.lit(n) for n in TB.CALENDAR_INPUTS])
    per_fold = per_fold.select(*KEYS, "horizon", "fold", F.element_at(names, F.col("_pos").cast("int")).alias("feature"), F.abs("_c").alias("importance"))
    return per_fold.groupBy(*KEYS, "horizon", "feature").agg(
        F.countDistinct("fold").alias("n_folds"), F.avg("importance").alias("importance")
    ).select(*KEYS, F.col("horizon").cast("int").alias("horizon"), "feature", "n_folds", "importance")


def window_size_sweep(
    spark: SparkSession, data_dir: str, windows=(30, 90, 180, 365), history_days: int = 365, test_days: int = 30, tz: str = DEFAULT_TZ
) -> DataFrame:
    """Calendar regression refitted weekly on 30, 90, 180 and 365-day windows; metrics pooled per window and horizon."""
    panel = read_panel(spark, data_dir)
    long = _calendar_long(spark, data_dir, tz)
    day12 = F.floor((F.unix_seconds("ts") - 12 * 3600) / 86400).cast("bigint")
    long = long.withColumn("_d", day12)
    prefix = L.day_gram_prefix(long, KEYS, TB.CALENDAR_INPUTS, F.col("_d"))
    origins = E.forecast_origins(panel, KEYS, every="week", after_days=history_days)
    origins = origins.select(*KEYS, F.floor((F.unix_seconds("origin") - 12 * 3600) / 86400).cast("bigint").alias("_od"))
    fw = origins.select(
        *KEYS, "_od", F.explode(F.array(*[F.lit(int(w)) for w in windows])).alias("window_days")
    ).select("*", F.explode(F.sequence(F.lit(1), F.lit(FT.HORIZON))).alias("horizon"))
    fw = fw.select(*KEYS, "horizon", "window_days", "_od", (F.col("_od") - F.col("window_days")).alias("_ws"), F.col("_od").alias("_we"))
    p1 = len(TB.CALENDAR_INPUTS) + 1
    stats = L.window_stats(prefix, fw, KEYS, p1, "_ws", "_we", ["window_days", "_od"])
    coefs = gram.solve(stats, [*KEYS, "horizon", "window_days", "_od"], min_rows=1)
    test = long.filter(L.complete([*TB.CALENDAR_INPUTS, "label"]))
    # Each test row is scored by every origin whose 30-day test range holds it.
    od_list = origins.groupBy(*KEYS).agg(F.collect_list("_od").alias("_ods"))
    test = test.join(od_list, KEYS).withColumn(
        "_od", F.explode(F.filter("_ods", lambda o: (F.col("_d") >= o) & (F.col("_d") < o + test_days)))
    )
    pred = test.join(coefs.select(*KEYS, "horizon", "window_days", "_od", "coef"), [*KEYS, "horizon", "_od"])
    scored = pred.select(
        *KEYS, "window_days", F.col("horizon").cast("int").alias("horizon"),
        gram.predict("coef", TB.CALENDAR_INPUTS).alias("predicted"), F.col("label").alias("actual"),
    )
    return E.point_metrics(scored, [*KEYS, "window_days", "horizon"])


def _price_lag_rows(panel: DataFrame, p: int, after: int = 0) -> DataFrame:
    g = G.hourly_grid(panel, KEYS, [PRICE], before=p, after=after)
    w = FT.bw(KEYS)
    lags = [F.lag(PRICE, k).over(w).alias(f"lag{k}") for k in range(1, p + 1)]
    return G.own_rows(g.select(*KEYS, "_blk", "_own", "_h", "ts", F.col(PRICE).alias("x"), *lags)).drop("_blk", "_own")


def _ar_coefficients(rows: DataFrame, groups: list[str], p: int, min_rows: int) -> DataFrame:
    feats = [f"lag{k}" for k in range(1, p + 1)]
    stats = gram.gram_stats(rows, groups, feats, "x")
    return gram.solve(stats, groups, min_rows=min_rows).select(*groups, "coef", "n", F.lit(p).alias("order"))


def _present_lag_rows(panel: DataFrame, p: int) -> DataFrame:
    """Present prices (x) with the ``p`` present prices before each, the hour of the earliest, and the next one's hour."""
    seq = G.present_sequence(panel, KEYS, PRICE)
    w = Window.partitionBy(*KEYS, "_blk").orderBy("pos")
    lags = [F.lag("x", k).over(w).alias(f"lag{k}") for k in range(1, p + 1)]
    rows = G.sequence_blocks(seq, KEYS, before=p, after=1).select("*", *lags, F.lag("_h", p).over(w).alias("_h0"), F.lead("_h", 1).over(w).alias("_next"))
    return G.own_rows(rows).withColumn("ts", from_hour_index("_h"))


def _daily_origins(panel: DataFrame, rows: DataFrame, p: int, at_hour: int = 12) -> DataFrame:
    """Test origins at ``at_hour`` UTC that the panel holds, with the last ``p`` present prices before each, latest first."""
    noons = TB.with_split(panel.select(*KEYS, "ts").distinct(), panel).where("split = 'test'").withColumn("_oh", hour_index("ts"))
    noons = noons.where((F.pmod("_oh", F.lit(24)) == at_hour) & (F.unix_seconds("ts") % 3600 == 0))
    ends = panel.groupBy(*KEYS).agg(F.max(hour_index("ts")).alias("_end"))
    first = F.col("_h") + 1 + F.pmod(at_hour - 1 - F.col("_h"), F.lit(24))
    last = F.coalesce("_next", "_end")
    known = rows.where(F.col(f"lag{p - 1}").isNotNull()).join(ends, KEYS).where(first <= last)
    known = known.select(*KEYS, F.explode(F.sequence(first, last, F.lit(24).cast("bigint"))).alias("_oh"), F.array("x", *[f"lag{k}" for k in range(1, p)]).alias("_hist"))
    return noons.select(*KEYS, "_oh", F.col("ts").alias("origin")).join(known, [*KEYS, "_oh"])


def _attach_actuals(fc: DataFrame, grid_prices: DataFrame) -> DataFrame:
    prices = grid_prices.select(*KEYS, F.col("ts").alias("target_ts"), F.col("x").alias("actual"))
    return fc.join(prices, [*KEYS, "target_ts"], "left")


def ar_forecast_rows(panel: DataFrame, order: int = 71, fallback: int = 24, horizon: int = FT.HORIZON) -> DataFrame:
    """Recursive AR forecasts without actuals (series_id, origin, target_ts, horizon, predicted)."""
    rows = TB.with_split(_present_lag_rows(panel, order), panel)
    train = rows.filter(F.col("split") == "train")
    main = _ar_coefficients(train, KEYS, order, 2 * (order + 1))
    back = _ar_coefficients(train.drop(*[f"lag{k}" for k in range(fallback + 1, order + 1)]), KEYS, fallback, 2 * (fallback + 1))
    coefs = back.join(main.select(*KEYS, F.col("coef").alias("_c1")), KEYS, "full_outer").select(
        *KEYS, F.coalesce(F.col("_c1"), F.col("coef")).alias("coef")
    )
    fc = _daily_origins(panel, rows, order).join(coefs, KEYS)
    fc = fc.select(*KEYS, "origin", F.posexplode(L.ar_recursion("coef", "_hist", horizon)).alias("_i", "predicted"))
    return fc.select(
        *KEYS,
        "origin",
        shift("origin", hours=F.col("_i")).alias("target_ts"),
        (F.col("_i") + 1).cast("int").alias("horizon"),
        "predicted",
    )


def ar_forecast(spark: SparkSession, data_dir: str, order: int = 71, source: str = "market_panel") -> DataFrame:
    """AR(71) with intercept fitted on all prices before the cut, forecasting 38 steps from each daily noon origin.

    Step s targets ``origin + s - 1`` hours because history ends one hour before the origin.
    """
    panel = read_panel(spark, data_dir, source)
    fc = ar_forecast_rows(panel, order)
    prices = _price_lag_rows(panel, 0)
    return _attach_actuals(fc, prices).select(*FORECAST_COLUMNS)


def attach_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """AR forecasts inner-joined to panel prices at their target time; horizon = hours from origin to target."""
    panel = read_panel(spark, data_dir)
    fc = ar_forecast_rows(panel)
    prices = panel.select(*KEYS, F.col("ts").alias("target_ts"), finite(PRICE).alias("actual")).dropDuplicates([*KEYS, "target_ts"])
    j = fc.join(prices, [*KEYS, "target_ts"], "inner")
    hours = F.floor((F.unix_seconds("target_ts") - F.unix_seconds("origin")) / 3600).cast("int")
    return j.select(*KEYS, "origin", "target_ts", hours.alias("horizon"), "predicted", "actual")


def _with_origins(panel: DataFrame, origins: DataFrame) -> DataFrame:
    """(series_id, hour, price, is_origin) for every price hour and every hour of ``origins`` (series_id, hour)."""
    prices = panel.where(F.unix_seconds("ts") % 3600 == 0).select(*KEYS, hour_index("ts").alias("hour"), finite(PRICE).alias("price"))
    marked = prices.withColumn("is_origin", F.lit(False)).unionByName(origins.select(*KEYS, "hour", F.lit(None).cast("double").alias("price"), F.lit(True).alias("is_origin")))
    return marked.groupBy(*KEYS, "hour").agg(F.max("price").alias("price"), F.max("is_origin").alias("is_origin"))


def rolling_ar_forecast(spark: SparkSession, data_dir: str, window_days: int = 90, order: int = 71, horizon: int = FT.HORIZON) -> DataFrame:
    """AR(71) refitted at each daily noon test origin on the prices of the preceding window."""
    panel = read_panel(spark, data_dir)
    tested = TB.with_split(panel.select(*KEYS, "ts").distinct(), panel).where("split = 'test' and unix_seconds(ts) % 86400 = 43200")
    prices = _with_origins(panel, tested.withColumn("hour", hour_index("ts")))
    fc = RL.rolling_autoregression(prices, KEYS[0], window_days * 24, order, horizon, 2 * order)
    fc = fc.select(
        *KEYS,
        from_hour_index("origin_hour").alias("origin"),
        from_hour_index(F.col("origin_hour") + F.col("step") - 1).alias("target_ts"),
        F.col("step").alias("horizon"),
        "predicted",
    )
    return _attach_actuals(fc, _price_lag_rows(panel, 0)).select(*FORECAST_COLUMNS, F.lit(window_days).cast("int").alias("window_days"))


ROLLING_LAGS = list(range(1, 25)) + [48, 168]


def rolling_lag_regression(spark: SparkSession, data_dir: str, window_days: int = 90, min_rows: int = 200) -> DataFrame:
    """Least squares on price lags 1..24, 48 and 168, refitted for every hourly test origin and horizon
    on the previous 90 days, using only labels known at the origin."""
    panel = read_panel(spark, data_dir)
    rows = _price_lag_rows(panel, 0)
    tested = TB.with_split(rows, panel).where("split = 'test'").select(*KEYS, F.col("_h").alias("hour"))
    fits = RL.rolling_lag_regression(_with_origins(panel, tested), KEYS[0], ROLLING_LAGS, HORIZONS, window_days * 24, min_rows)
    fc = fits.select(
        *KEYS,
        from_hour_index("origin_hour").alias("origin"),
        from_hour_index(F.col("origin_hour") + F.col("horizon")).alias("target_ts"),
        "horizon",
        "predicted",
    )
    return _attach_actuals(fc, rows).where("actual is not null").select(*FORECAST_COLUMNS)


def _scaled(spark: SparkSession, data_dir: str, robust: bool) -> DataFrame:
    panel = read_panel(spark, data_dir)
    g = G.own_rows(G.hourly_grid(panel, KEYS, MEASURES)).select(*KEYS, "ts", *MEASURES)
    g = TB.with_split(g, panel)
    train = g.filter(F.col("split") == "train")
    if robust:
        aggs = [F.percentile(m, [0.25, 0.5, 0.75]).alias(f"_q_{m}") for m in MEASURES]
        st = train.groupBy(*KEYS).agg(*aggs)
        cols = {}
        for m in MEASURES:
            q = F.col(f"_q_{m}")
            iqr = q[2] - q[0]
            cols[m] = (F.col(m) - q[1]) / F.when(iqr == 0, F.lit(1.0)).otherwise(iqr)
        helper = [f"_q_{m}" for m in MEASURES]
    else:
        aggs = []
        for m in MEASURES:
            aggs += [F.avg(m).alias(f"_m_{m}"), F.stddev_pop(m).alias(f"_s_{m}")]
        st = train.groupBy(*KEYS).agg(*aggs)
        cols = {}
        for m in MEASURES:
            s = F.col(f"_s_{m}")
            cols[m] = (F.col(m) - F.col(f"_m_{m}")) / F.when(s.isNull() | (s == 0), F.lit(1.0)).otherwise(s)
        helper = [f"_{t}_{m}" for m in MEASURES for t in ("m", "s")]
    j = g.join(st, KEYS, "left").withColumns(cols).drop(*helper)
    return j.select(*KEYS, "ts", "split", *MEASURES)


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every measure standardised with the mean and population deviation of its series' train rows."""
    return _scaled(spark, data_dir, robust=False)


def robust_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every measure centred on the train median and divided by the train interquartile range."""
    return _scaled(spark, data_dir, robust=True)


def time_split(spark: SparkSession, data_dir: str, closed: str = "both") -> DataFrame:
    """Panel rows assigned to train and test by a cut 30 days before each series' last timestamp."""
    return E.time_split(read_panel(spark, data_dir).select(*KEYS, "ts").distinct(), KEYS, closed=closed)


def fraction_split(spark: SparkSession, data_dir: str, frac: float = 0.8) -> DataFrame:
    """The first 80% of each series' rows in time order train; the rest validate."""
    return E.fraction_split(read_panel(spark, data_dir), KEYS, frac=frac)


def require_history(spark: SparkSession, data_dir: str, min_rows: int = 100) -> DataFrame:
    """Panel rows of series with at least ``min_rows`` present prices."""
    p = read_panel(spark, data_dir).select(*KEYS, "ts", PRICE)
    return E.require_history(p, KEYS, PRICE, min_rows)


def forecast_origins(spark: SparkSession, data_dir: str, every: str = "day", at_hour: int = 12, window_days: int = 90) -> DataFrame:
    """Daily (or weekly) noon UTC origins present in each series, with the size of their history window."""
    panel = read_panel(spark, data_dir)
    o = E.forecast_origins(panel, KEYS, every=every, at_hour=at_hour, window_days=window_days)
    cum = E.cumulative_counts(panel, KEYS)
    return E.count_in_ranges(o, cum, KEYS, "history_start", "history_end", "n_history").select(
        *KEYS, "origin", "history_start", "history_end", "n_history"
    )


def select_feature_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature names of the multivariate table in each named feature set."""
    names = TB.feature_columns(TB.multivariate_table(spark, data_dir, drop_incomplete=False))
    rows = [(s, f) for s in TB.FEATURE_SETS for f in names if TB.in_feature_set(s, f)]
    return spark.createDataFrame(rows, "feature_set string, feature string")


def supervised_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multivariate feature rows in long form: one row per horizon with its label, which complete rows always have."""
    t = TB.multivariate_table(spark, data_dir)
    long = L.long_by_horizon(t, KEYS, HORIZONS)
    feats = TB.feature_columns(t)
    return long.select(*KEYS, "ts", F.col("horizon").cast("int").alias("horizon"), "label", *feats)


def multivariate_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 313-column multi-driver feature table, complete rows only."""
    return TB.multivariate_table(spark, data_dir)


def univariate_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 111-column price-only feature table, complete rows only."""
    return TB.univariate_table(spark, data_dir)


def seasonal_naive_accuracy(spark: SparkSession, data_dir: str, horizons=(14, 24, 38), tz: str = DEFAULT_TZ) -> DataFrame:
    """How well the same hour on the latest known day predicts each series h hours ahead.

    For origin t and horizon h the forecast is the price ``(-h mod 24)`` hours
    before the origin (the target's hour of day on the latest day known at t);
    accuracy is pooled per series and horizon over every origin of the grid.
    """
    panel = read_panel(spark, data_dir)
    g = G.hourly_grid(panel, KEYS, [PRICE], before=23, after=max(horizons))
    w = FT.bw(KEYS)
    items = F.array(
        *[
            F.struct(
                F.lit(h).alias("horizon"),
                (F.lag(PRICE, (-h) % 24).over(w) if (-h) % 24 else F.col(PRICE)).alias("predicted"),
                F.lead(PRICE, h).over(w).alias("actual"),
            )
            for h in horizons
        ]
    )
    rows = G.own_rows(g.select(*KEYS, "_own", "_blk", "ts", items.alias("_f"))).select(*KEYS, "ts", F.inline("_f"))
    return E.point_metrics(rows, [*KEYS, "horizon"])
