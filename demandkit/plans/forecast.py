"""Forecasting jobs: splits, naive and seasonal baselines, the shared tree model, holdouts."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandkit.functions.dates import as_date
from demandkit.functions.numeric import ratio
from demandkit.operators import features as X
from demandkit.operators import forecast as Fc
from demandkit.operators import metrics as M
from demandkit.operators import transforms as R
from demandkit.operators.boosting import fit_boosted_trees
from demandkit.plans.common import DENSE_DAILY_SQL, DENSE_WEEKLY_SQL, daily, dense_daily, dense_weekly, load
from demandkit.session import checkpointed, new_run_dir
from demandkit.sources.sinks import write_parquet

KEYS = ["item_id"]
DATE = "service_date"


def split_by_date(spark: SparkSession, data_dir: str, cutoff="2026-01-05", train_weeks: int = 156,
                  test_weeks: int = 13) -> DataFrame:
    """Weekly rows labelled train or test around a cutoff."""
    return Fc.split_by_date(dense_weekly(spark, data_dir), "week_start", cutoff, train_weeks, test_weeks).select(
        "item_id", "week_start", "qty", "split")


SPLIT_BY_DATE_SQL = f"""
SELECT item_id, week_start, qty,
       CASE WHEN week_start < DATE '2026-01-05' THEN 'train' ELSE 'test' END AS split
FROM ({DENSE_WEEKLY_SQL})
WHERE week_start >= DATE '2026-01-05' - INTERVAL 1092 DAY AND week_start < DATE '2026-01-05' + INTERVAL 91 DAY
"""


def split_last_horizon(spark: SparkSession, data_dir: str, horizon: int = 90) -> DataFrame:
    """Dense daily rows with the panel's last ``horizon`` dates held out."""
    return Fc.split_last_horizon(dense_daily(spark, data_dir), DATE, horizon).select(*KEYS, DATE, "qty", "split")


SPLIT_LAST_HORIZON_SQL = f"""
WITH d AS ({DENSE_DAILY_SQL})
SELECT item_id, service_date, qty,
       CASE WHEN service_date > (SELECT MAX(service_date) FROM d) - 90 THEN 'test' ELSE 'train' END AS split
FROM d
"""


def _test_rows(spark: SparkSession, data_dir: str, start: str, end: str):
    dense = dense_daily(spark, data_dir)
    test = dense.where((F.col(DATE) >= F.lit(start).cast("date")) & (F.col(DATE) < F.lit(end).cast("date")))
    return dense, test.select(*KEYS, DATE, "qty")


def naive_same_date(spark: SparkSession, data_dir: str, start="2026-01-01", end="2026-04-01") -> DataFrame:
    """Each test day forecast by the same calendar date a year earlier."""
    dense, test = _test_rows(spark, data_dir, start, end)
    return Fc.naive_same_date(test, dense, KEYS, DATE)


def _naive_sql(back: str) -> str:
    return f"""
WITH d AS ({DENSE_DAILY_SQL})
SELECT t.item_id, t.service_date, t.qty, h.qty AS forecast
FROM d t LEFT JOIN d h ON h.item_id = t.item_id AND h.service_date = {back}
WHERE t.service_date >= DATE '2026-01-01' AND t.service_date < DATE '2026-04-01'
"""


NAIVE_SAME_DATE_SQL = _naive_sql("CAST(t.service_date - INTERVAL 1 YEAR AS DATE)")


def naive_same_weekday(spark: SparkSession, data_dir: str, start="2026-01-01", end="2026-04-01") -> DataFrame:
    """Each test day forecast by the same weekday 52 weeks earlier."""
    dense, test = _test_rows(spark, data_dir, start, end)
    return Fc.naive_same_weekday(test, dense, KEYS, DATE)


NAIVE_SAME_WEEKDAY_SQL = _naive_sql("t.service_date - 364")


def seasonal_moving_average(spark: SparkSession, data_dir: str, train_end="2026-03-31", horizon: int = 90,
                            window: int = 1, season: int = 364) -> DataFrame:
    """The next ``horizon`` days after training as the mean of values 1..window seasons back."""
    dense = dense_daily(spark, data_dir)
    train = dense.where(F.col(DATE) <= F.lit(train_end).cast("date"))
    start = as_date(train_end) + dt.timedelta(days=1)
    return Fc.seasonal_moving_average(train, KEYS, DATE, "qty", start, horizon, window, season)


SEASONAL_MOVING_AVERAGE_SQL = f"""
WITH d AS (SELECT * FROM ({DENSE_DAILY_SQL}) WHERE service_date <= DATE '2026-03-31'),
g AS (SELECT item_id, CAST(unnest(generate_series(DATE '2026-04-01', DATE '2026-06-29', INTERVAL 1 DAY)) AS DATE) AS service_date
      FROM (SELECT DISTINCT item_id FROM d))
SELECT g.item_id, g.service_date, CAST(h.qty AS DOUBLE) AS forecast
FROM g LEFT JOIN d h ON h.item_id = g.item_id AND h.service_date = g.service_date - 364
"""


#: A forecast model: history rows before a date, that date and a number of days give (item, date, forecast) rows for
#: the days from that date on. It may leave out rows it can't forecast.
Model = Callable[[DataFrame, dt.date, int], DataFrame]


def seasonal_forecast(history: DataFrame, start, horizon: int = 90, season: int = 364, steps=("log", "scale")) -> DataFrame:
    """Each of ``horizon`` days from ``start`` on as the value one season earlier, read through the target ``steps``."""
    if horizon > season:
        raise ValueError("the horizon must not exceed the season length")
    first = as_date(start) - dt.timedelta(days=season)
    chained = R.apply_chain(history.withColumn("_train", F.lit(True)), KEYS, DATE, "qty", steps, "_train")
    past = chained.where(F.col(DATE).between(F.lit(first), F.lit(first + dt.timedelta(days=horizon - 1))))
    moved = past.withColumn(DATE, F.date_add(DATE, season)).withColumn("_t", R.epoch_seconds(DATE))
    return moved.select(*KEYS, DATE, R.invert_chain(F.col("_y"), steps).alias("forecast"))


def holdout_forecasts(panel: DataFrame, models: dict[str, Model], horizon: int = 90) -> DataFrame:
    """Forecasts of every model for the held-out last ``horizon`` dates of a dense panel, in tickets.

    One cutoff holds for all series. Models see the same rows before it and none after, and are read on the same
    held-out rows. Returns ``model``, the item, date and quantity, and ``forecast``; a model's missing and NULL
    forecasts are absent.
    """
    last = panel.agg(F.max(DATE)).first()[0]
    if last is None:
        return panel.select(F.lit("").alias("model"), *KEYS, DATE, "qty", F.lit(0.0).alias("forecast"))
    start = last - dt.timedelta(days=horizon - 1)
    history = checkpointed(panel.where(F.col(DATE) < F.lit(start)))
    found = [
        model(history, start, horizon).select(F.lit(name).alias("model"), *KEYS, DATE, F.col("forecast").cast("double"))
        for name, model in models.items()
    ]
    test = panel.where(F.col(DATE) >= F.lit(start)).select(*KEYS, DATE, "qty")
    rows = reduce(DataFrame.union, found).where("forecast IS NOT NULL").join(test, [*KEYS, DATE])
    return rows.select("model", *KEYS, DATE, "qty", "forecast")


def holdout_evaluate(spark: SparkSession, data_dir: str, panel_end="2026-06-01", horizon: int = 90,
                     out_dir: str | None = None, model: Model = seasonal_forecast) -> DataFrame:
    """Hold out the last 90 days of every series, forecast them with ``model`` and score each series.

    Writes the forecasts and the scores.
    """
    panel = checkpointed(dense_daily(spark, data_dir).where(F.col(DATE) < F.lit(panel_end).cast("date")))
    out = out_dir or new_run_dir(spark, "holdout_evaluate")
    rows = holdout_forecasts(panel, {"model": model}, horizon).drop("model")
    write_parquet(rows, f"{out}/forecasts", overwrite=True)
    written = spark.read.parquet(f"{out}/forecasts")
    write_parquet(M.series_metrics(written, KEYS, "qty", "forecast", count_col="n_days"), f"{out}/scores", overwrite=True)
    return spark.read.parquet(f"{out}/scores")


HOLDOUT_EVALUATE_SQL = f"""
WITH d AS (SELECT * FROM ({DENSE_DAILY_SQL}) WHERE service_date < DATE '2026-06-01'),
c AS (SELECT MAX(service_date) - 90 AS cut FROM d),
t AS (SELECT d.item_id, d.service_date, d.qty, h.qty AS forecast FROM d
      JOIN d h ON h.item_id = d.item_id AND h.service_date = d.service_date - 364
      WHERE d.service_date > (SELECT cut FROM c) AND h.service_date <= (SELECT cut FROM c))
SELECT item_id, COUNT(*) AS n_days, SUM(abs(forecast - qty)) AS abs_error, SUM(qty) AS actual_total,
       SUM(abs(forecast - qty)) / NULLIF(SUM(qty), 0) AS wape, SUM(forecast - qty) / NULLIF(SUM(qty), 0) AS bias
FROM t GROUP BY 1
"""


def seasonal_models(train_value: Column, keys: list[str], date_col: str) -> dict[str, Column]:
    """Forecasts of a day from training values one or two years back, by name.

    ``train_value`` is NULL outside the training rows. All look back inside
    the same window over a series, so no join is needed.
    """
    order = Window.partitionBy(*keys).orderBy(F.unix_date(date_col))

    def back(days: int) -> Column:
        return F.max(train_value).over(order.rangeBetween(-days, -days))

    a_year = F.datediff(date_col, F.add_months(date_col, -12))
    two = F.array_compact(F.array(back(364), back(728)))
    mean = F.when(F.size(two) > 0, F.aggregate(two, F.lit(0.0), lambda t, v: t + v) / F.size(two))
    return {"same_weekday": back(364), "same_date": F.when(a_year == 366, back(366)).otherwise(back(365)), "two_year_mean": mean}


def score_models_and_chains(spark: SparkSession, data_dir: str, panel_end="2026-06-01", horizon: int = 90) -> DataFrame:
    """Score seasonal models under every target chain on one shared holdout.

    One row per model and chain: training rows that the chain can't use,
    held-out rows without a forecast, and WAPE and bias over the ``n_rows``
    held-out rows that every model and chain could forecast.
    """
    panel = checkpointed(dense_daily(spark, data_dir).where(F.col(DATE) < F.lit(panel_end).cast("date")))
    split = checkpointed(Fc.split_last_horizon(panel, DATE, horizon).withColumn("_train", F.col("split") == "train"))
    parts = []
    for name, steps in CHAINS.items():
        chained = R.apply_chain(split, KEYS, DATE, "qty", list(steps), "_train")
        models = seasonal_models(F.when(F.col("_train"), F.col("_y")), KEYS, DATE)
        found = chained.select("*", *[c.alias(f"_{m}") for m, c in models.items()])
        pairs = F.array(*[
            F.struct(F.lit(m).alias("model"), R.invert_chain(F.col(f"_{m}"), steps).alias("forecast")) for m in models])
        used = found.where(~F.col("_train") | F.col("_y").isNull())
        parts.append(used.select(*KEYS, DATE, "qty", "_train", F.lit(name).alias("chain"), pairs.alias("pairs")))
    rows = checkpointed(reduce(DataFrame.union, parts))
    ready = F.forall("pairs", lambda p: p["forecast"].isNotNull())
    by_day = Window.partitionBy(*KEYS, DATE)
    long = rows.select("*", F.min(~F.col("_train") & ready).over(by_day).alias("_shared")).select(
        "chain", "qty", "_train", "_shared", F.explode("pairs").alias("p")).select("*", "p.*")
    qty = F.sum(F.when(F.col("_shared"), F.col("qty")))
    error = F.when(F.col("_shared"), F.col("forecast") - F.col("qty"))
    scores = long.groupBy("model", "chain").agg(
        F.count_if("_train").alias("undefined_rows"), F.count_if(~F.col("_train") & F.col("forecast").isNull()).alias("lost_rows"),
        F.count_if("_shared").alias("n_rows"), ratio(F.sum(F.abs(error)), qty).alias("wape"), ratio(F.sum(error), qty).alias("bias"))
    names = [(m, c) for m in ("same_weekday", "same_date", "two_year_mean") for c in CHAINS]
    every = spark.createDataFrame(names, "model string, chain string")
    return every.join(scores, ["model", "chain"], "left").fillna(0, ["undefined_rows", "lost_rows", "n_rows"])


#: Stands for a feature that a target chain left undefined.
UNDEFINED = -1e6


def gbt_forecast(dense: DataFrame, cutoff, horizon: int = 90, max_iter: int = 500, depth: int = 5,
                 step: float = 0.25, steps=("log", "scale"), young: bool = False) -> DataFrame:
    """Train one boosted-tree model over all series on history before ``cutoff`` and forecast ``horizon`` days.

    The target goes through ``steps`` (fitted on training rows), features
    are computed on the transformed target of a panel padded with zeros to
    the cutoff, and predictions are inverted back to tickets. Only rows
    before the cutoff are read, so later data cannot change a forecast.
    Series without a full year of history add no training rows and are
    forecast only if ``young``, from the first day that has every feature.
    """
    c = as_date(cutoff)
    dense = checkpointed(dense.where(F.col(DATE) < F.lit(c)))
    panel = Fc.extend_panel(dense, KEYS, DATE, "qty", c, horizon)
    known = F.col("_role") == "history"
    spans = panel.where(known).groupBy(*KEYS).agg(F.min(DATE).alias("_first"), F.max(DATE).alias("_last"))
    panel = panel.join(spans, KEYS).withColumn("_train", known & (F.datediff(DATE, "_first") >= 365))
    # The target steps of a young series are fitted on all of its history.
    panel = panel.withColumn("_fit", F.col("_train") | (known & (F.datediff("_last", "_first") < 365)))
    chained = R.apply_chain(panel.withColumn("qty", F.when(F.col("_role") != "future", F.col("qty"))), KEYS, DATE,
                            "qty", list(steps), "_fit")
    chained = X.deal_series(chained.withColumn("_target", F.col("_y")), KEYS, dense.count())
    feats = X.model_features(chained, KEYS, DATE, "_target")
    codes = X.encode_series(dense.where(F.col(DATE) < F.lit(c)), KEYS[0])
    feats = feats.join(codes, KEYS[0], "left").withColumn("is_weekend", F.col("is_weekend").cast("double"))
    # A chain can leave values undefined (log of a value at or below -1). Rows with an undefined target are left out
    # of training; an undefined feature gets a value far from all others, which trees split off like a missing one.
    feats = feats.fillna(UNDEFINED, X.FEATURE_COLUMNS)
    train = feats.where(F.col("_train") & F.col("_target").isNotNull()).select(*X.FEATURE_COLUMNS, F.col("_target").alias("label"))
    train = checkpointed(train)
    n = train.count()
    if n == 0:
        # No series has a year of history before the cutoff: nothing to forecast.
        return feats.where(F.lit(False)).select(*KEYS, DATE, F.lit(None).cast("double").alias("forecast"))
    slots = train.sparkSession.sparkContext.defaultParallelism
    train = train.repartition(Fc.training_partitions(n, slots))
    model = fit_boosted_trees(train, X.FEATURE_COLUMNS, "label", max_iter, depth, step)
    ready = F.datediff(DATE, "_first") >= 365
    if not young:
        ready = ready & (F.datediff("_last", "_first") >= 365)
    future = feats.where((F.col("_role") == "future") & ready)
    pred = future.withColumn("prediction", model.prediction())
    return pred.select(*KEYS, DATE, R.invert_chain(F.col("prediction"), list(steps)).alias("forecast"))


def global_gbt_forecast(spark: SparkSession, data_dir: str, cutoff="2026-04-01", horizon: int = 90,
                        max_iter: int = 500) -> DataFrame:
    """One boosted-tree model over all items forecasting 90 days of daily tickets."""
    return gbt_forecast(dense_daily(spark, data_dir, before=cutoff), cutoff, horizon, max_iter)


def tree_seasonal_holdout(spark: SparkSession, data_dir: str, panel_end="2026-06-01", horizon: int = 90, max_iter: int = 500,
                          out_dir: str | None = None) -> DataFrame:
    """Score the shared tree model and the seasonal baseline on one holdout, to see whether the tree earns its cost.

    Both are scored on the held-out days at least 365 days after an item's first day, which both can forecast. Writes
    all their forecasts per item and date; returns one row per model and item.
    """
    panel = checkpointed(dense_daily(spark, data_dir).where(F.col(DATE) < F.lit(panel_end).cast("date")))
    models = {"tree": partial(gbt_forecast, max_iter=max_iter, young=True), "seasonal": seasonal_forecast}
    path = (out_dir or new_run_dir(spark, "tree_seasonal_holdout")) + "/forecasts"
    write_parquet(holdout_forecasts(panel, models, horizon), path, overwrite=True)
    first = panel.groupBy(*KEYS).agg(F.min(DATE).alias("_first"))
    scored = spark.read.parquet(path).join(first, KEYS).where(F.datediff(DATE, "_first") >= 365)
    scores = M.series_metrics(scored, ["model", *KEYS], "qty", "forecast", count_col="n_days")
    return scores.select("model", *KEYS, "n_days", "actual_total", "abs_error", "wape")


TREE_SEASONAL_HOLDOUT_SQL = f"""
WITH d AS (SELECT *, MIN(service_date) OVER (PARTITION BY item_id) AS first_day
           FROM ({DENSE_DAILY_SQL}) WHERE service_date < DATE '2026-06-01'),
t AS (SELECT d.item_id, d.qty, h.qty AS forecast FROM d
      JOIN d h ON h.item_id = d.item_id AND h.service_date = d.service_date - 364
      WHERE d.service_date > (SELECT MAX(service_date) - 90 FROM d) AND d.service_date - d.first_day >= 365)
SELECT 'seasonal' AS model, item_id, COUNT(*) AS n_days, SUM(qty) AS actual_total, SUM(abs(forecast - qty)) AS abs_error,
       SUM(abs(forecast - qty)) / NULLIF(SUM(qty), 0)::DOUBLE AS wape
FROM t GROUP BY 2
"""


def score_on_shared_days(forecasts: dict[str, DataFrame], actual: DataFrame) -> DataFrame:
    """Score rival forecasts (keys, date, ``forecast``) on the days of ``actual`` that all of them cover.

    One row per name, also if nothing is shared: ``n_rows`` scored days,
    ``n_missing`` days of ``actual`` without this forecast, pooled WAPE and
    bias, and the mean WAPE over ``n_series`` series.
    """
    wide = actual.select(*KEYS, DATE, "qty")
    for name, rows in forecasts.items():
        wide = wide.join(rows.select(*KEYS, DATE, F.col("forecast").alias(name)), [*KEYS, DATE], "left")
    shared = F.lit(True)
    for name in forecasts:
        shared = shared & F.col(name).isNotNull()
    pairs = F.array(*[F.struct(F.lit(n).alias("forecast_name"), F.col(n).cast("double").alias("forecast")) for n in forecasts])
    long = checkpointed(wide.select(*KEYS, "qty", shared.alias("shared"), F.explode(pairs).alias("p")).select(
        *KEYS, "qty", "shared", "p.*"))
    missing = long.groupBy("forecast_name").agg(F.count_if(F.col("forecast").isNull()).alias("n_missing"))
    scored = long.where("shared")
    pooled = M.series_metrics(scored, ["forecast_name"], "qty", "forecast").select(
        "forecast_name", "n_rows", F.col("wape").alias("wape_micro"), F.col("bias").alias("bias_micro"))
    macro = M.series_metrics(scored, ["forecast_name", *KEYS], "qty", "forecast").groupBy("forecast_name").agg(
        F.count(F.lit(1)).alias("n_series"), F.avg("wape").alias("wape_macro"))
    out = actual.sparkSession.createDataFrame([(n,) for n in forecasts], "forecast_name string")
    for part in (pooled, missing, macro):
        out = out.join(part, "forecast_name", "left")
    return out.fillna(0, ["n_rows", "n_missing", "n_series"])


def regular_forecast_benchmark(spark: SparkSession, data_dir: str, cutoff="2026-04-01", horizon: int = 90,
                               max_iter: int = 500) -> DataFrame:
    """The tree model on the regular cohort against the archived run made at the cutoff.

    The cohort and the model know only sales before the cutoff. Both forecasts
    are scored against booked tickets (0 on days without sales) on the
    item-days where both exist.
    """
    from demandkit.operators import cohorts as C
    from demandkit.plans.cohorts import regular_range

    regular = C.select_regular(daily(spark, data_dir, *regular_range(cutoff))).where("selected").select("item_id")
    model = gbt_forecast(
        dense_daily(spark, data_dir, before=cutoff).join(regular, "item_id", "left_semi"), cutoff, horizon, max_iter)
    (archive,) = load(spark, data_dir, "forecast_archive")
    c = as_date(cutoff)
    run = archive.where(F.col("snapshot_date") == F.lit(c)).join(regular, "item_id", "left_semi").where(
        (F.col(DATE) >= F.lit(c)) & (F.col(DATE) < F.lit(c + dt.timedelta(days=horizon))))
    sales = daily(spark, data_dir, c, c + dt.timedelta(days=horizon))
    actual = run.select(*KEYS, DATE).join(sales, [*KEYS, DATE], "left").fillna(0, ["qty"])
    return score_on_shared_days({"model": model, "archive": run}, actual)


CHAINS = {
    "log_scale_logtrend": ("log", "scale", "log_trend"),
    "lintrend_log_scale": ("linear_trend", "log", "scale"),
    "log_scale_lintrend": ("log", "scale", "linear_trend"),
    "log_scale": ("log", "scale"),
}


def compare_transform_chains(spark: SparkSession, data_dir: str, cutoff="2026-04-01", horizon: int = 90,
                             max_iter: int = 500, target_year: int = 2025, **selection) -> DataFrame:
    """Score the shared tree model under four target chains on the trending-item panel.

    ``selection`` overrides the thresholds of the trending selection. Every
    chain trains on sales before the cutoff and is scored on the same days of
    the next ``horizon``, days without sales as 0: those that all chains could
    forecast. A chain can't use rows where it takes the log of a value at or below -1; the days that
    it lost are in ``n_missing``. There are four rows even if no item trends.

    The models are trained at the same time: a boosting round is a row of short jobs, which leave most task slots idle.
    """
    from demandkit.operators import cohorts as C

    lo, hi = dt.date(target_year - 1, 1, 1), dt.date(target_year + 1, 1, 1)
    trending = C.select_trending(daily(spark, data_dir, lo, hi), target_year, **selection).where("selected").select("item_id")
    dense = checkpointed(dense_daily(spark, data_dir, before=cutoff).join(trending, "item_id", "left_semi"))
    c = as_date(cutoff)
    last = c + dt.timedelta(days=horizon - 1)
    days = dense.select("item_id").distinct().select("item_id", F.explode(F.sequence(F.lit(c), F.lit(last))).alias(DATE))
    served = days.join(daily(spark, data_dir, c, last, end_inclusive=True), [*KEYS, DATE], "left").fillna(0, ["qty"])

    def forecast(steps: tuple[str, ...]) -> DataFrame:
        return checkpointed(gbt_forecast(dense, cutoff, horizon, max_iter, steps=steps))

    with ThreadPoolExecutor(len(CHAINS)) as pool:
        running = {name: pool.submit(inheritable_thread_target(spark)(forecast), steps) for name, steps in CHAINS.items()}
        forecasts = {name: run.result() for name, run in running.items()}
    return score_on_shared_days(forecasts, served).withColumnRenamed("forecast_name", "chain")
