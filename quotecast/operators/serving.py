"""Serving: apply Production models to the latest history, and check served forecasts.

Models are applied to fresh history, not to the data they were trained on:
a moving average takes the mean of the last ``w`` usable prices, a seasonal
ARIMA continues the latest prices with its stored coefficients, and boosted
trees forecast recursively from their saved leaves (or, when none were saved, from
leaves refitted with the stored hyperparameters to the series' recent prices).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotecast.functions import is_usable
from quotecast.operators import boosted_trees, registry, saved_trees, sarima
from quotecast.operators.features import HORIZON
from quotecast.operators.forecasters import spread_series
from quotecast.operators.metrics import score
from quotecast.session import ship_package

FORECAST_SCHEMA = T.StructType([
    T.StructField("series_id", T.StringType()),
    T.StructField("step", T.IntegerType()),
    T.StructField("date", T.DateType()),
    T.StructField("forecast", T.DoubleType()),
    T.StructField("version", T.IntegerType()),
])
NAMED_FORECAST = T.StructType([T.StructField("name", T.StringType()), *FORECAST_SCHEMA.fields])


def dedup_forecasts(forecast_runs: DataFrame) -> DataFrame:
    """One row per (series, issue, step): a rewritten issue replaces the earlier copy."""
    keep = F.max_by(F.struct("date", "forecast", "version", "forecast_id"), "forecast_id").alias("k")
    return forecast_runs.groupBy("series_id", "issued_on", "step").agg(keep).select(
        "series_id", "issued_on", "step", "k.date", "k.forecast", "k.version", "k.forecast_id"
    )


def current_forecast(forecast_runs: DataFrame) -> DataFrame:
    """Each series' latest issue, one row per step (greatest ``forecast_id`` wins within the issue).

    Rewrites collapse first in a map-side aggregate, so the per-series window
    that finds the latest issue sees at most one row per issue and step.
    """
    g = Window.partitionBy("series_id")
    issues = dedup_forecasts(forecast_runs)
    latest = issues.withColumn("_latest", F.max("issued_on").over(g)).where(F.col("issued_on") == F.col("_latest"))
    return latest.select("series_id", "step", "date", "forecast", "version", "issued_on")


def forecast_vs_actual(forecast_runs: DataFrame, history: DataFrame) -> DataFrame:
    """Served forecasts matched with the quote later observed for their series and date.

    History is first restricted to dates on or after the earliest forecast
    date, a bound on the grouping key that reaches the scan of landed rows.
    """
    fc = dedup_forecasts(forecast_runs)
    lo = fc.select(F.min("date")).scalar()
    actual = history.where(F.col("date") >= lo).select("series_id", "date", F.col("buy_price").alias("actual"))
    ok = is_usable("actual") & is_usable("forecast")
    return fc.join(actual, ["series_id", "date"]).select(
        "series_id", "issued_on", "step", "date", "forecast", "actual",
        F.when(ok, F.col("actual") - F.col("forecast")).alias("error"), "version",
    )


def forecast_drift(forecast_runs: DataFrame) -> DataFrame:
    """How far each served forecast moved from the previous issue's forecast for the same target date.

    Rewrites collapse first (greatest ``forecast_id`` per series, issue and
    step), so the window per series and target date sees at most one row
    per issue. ``drift`` is null for the first issue of a date or when either
    forecast is null or NaN.
    """
    fc = dedup_forecasts(forecast_runs)
    w = Window.partitionBy("series_id", "date").orderBy("issued_on")
    prev = F.lag("forecast").over(w)
    ok = is_usable("forecast") & is_usable(prev)
    return fc.select(
        "series_id", "date", "issued_on", "step", "forecast", prev.alias("previous_forecast"),
        F.lag("issued_on").over(w).alias("previous_issued_on"),
        F.when(ok, F.col("forecast") - prev).alias("drift"),
    )


def forecast_accuracy(matched: DataFrame) -> DataFrame:
    """RMSE, MAE, MAPE and R squared of served forecasts per series and model version."""
    rows = matched.where(F.col("error").isNotNull())
    return score(rows, ["series_id", "version"], with_count=True).select(
        "series_id", "version", "n", "rmse", "mae", "mape", "r2"
    )


def live_models(versions: DataFrame, runs: DataFrame, model: str | None = None) -> DataFrame:
    live = registry.production_lookup(versions, runs)
    if model is not None:
        live = live.where(F.col("model") == model)
    return live


def usable_history(history: DataFrame, series: DataFrame) -> DataFrame:
    """Usable history rows of the given series (a semi join on ``series_id``)."""
    return history.where(is_usable("buy_price")).join(series.select("series_id"), "series_id", "left_semi")


def serve_moving_average(versions: DataFrame, runs: DataFrame, history: DataFrame,
                         horizon: int = HORIZON) -> DataFrame:
    """Mean of the last ``w`` usable prices (``w`` = first stored param) at every step."""
    live = live_models(versions, runs, "moving_average").select(
        "series_id", "version", F.element_at("params", 1).alias("_w")
    ).where(F.col("_w") >= 1).withColumn("_w", F.floor("_w").cast("int"))
    rows = usable_history(history, live).join(live, "series_id")
    wd = Window.partitionBy("series_id").orderBy(F.desc("date"))
    tail = rows.withColumn("_r", F.row_number().over(wd)).where(F.col("_r") <= F.col("_w"))
    level = tail.groupBy("series_id").agg(
        F.avg("buy_price").alias("forecast"), F.max("date").alias("_last"), F.first("version").alias("version")
    )
    return _calendar(level, horizon)


def _calendar(level: DataFrame, horizon: int) -> DataFrame:
    return level.select("series_id", "forecast", "version", "_last",
                        F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step")).select(
        "series_id", F.col("step").cast("int").alias("step"), F.date_add("_last", F.col("step")).alias("date"),
        "forecast", F.col("version").cast("int").alias("version"),
    )


def _sarima_serve_group(pdf: pd.DataFrame, horizon: int) -> pd.DataFrame:
    pdf = pdf.sort_values("date")
    y = pdf["buy_price"].to_numpy(dtype=float)
    if len(y) < sarima.MIN_SERVE:
        return pd.DataFrame(columns=[f.name for f in NAMED_FORECAST.fields])
    first, last = pdf.iloc[0], pd.Timestamp(pdf["date"].iloc[-1])
    steps = np.arange(1, horizon + 1, dtype="int32")
    return pd.DataFrame({
        "name": first["name"],
        "series_id": first["series_id"],
        "step": steps,
        "date": [(last + pd.Timedelta(days=int(s))).date() for s in steps],
        "forecast": sarima.forecast(y, first["params"], horizon),
        "version": np.int32(first["version"]),
    })


def serve_sarima(versions: DataFrame, runs: DataFrame, history: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Continue each series' usable prices with its stored seasonal ARIMA coefficients, without refitting.

    Served are live models with four coefficients strictly between -1 and 1 whose
    series has at least 8 usable prices; :func:`unserved` tells the others.
    """
    ship_package(history.sparkSession)
    good = (F.size("params") == 4) & F.forall("params", lambda p: F.abs(p) < 1)
    live = live_models(versions, runs, "sarima").where(good).select("name", "series_id", "version", "params")
    rows = usable_history(history, live).join(live, "series_id").select(
        "name", "series_id", "date", "buy_price", "version", "params")
    return spread_series(rows).groupBy("series_id", "name").applyInPandas(
        lambda pdf: _sarima_serve_group(pdf, horizon), schema=NAMED_FORECAST)


def unserved(versions: DataFrame, runs: DataFrame, forecasts: DataFrame, model: str | None = None) -> DataFrame:
    """Live models (of one kind, if given) whose series has no forecast."""
    return live_models(versions, runs, model).join(forecasts.select("series_id"), "series_id", "left_anti").select(
        "name", "series_id", "version", "run_id", "model")


def serve_saved_trees(versions: DataFrame, runs: DataFrame, tree_leaves: DataFrame, history: DataFrame,
                      horizon: int = HORIZON) -> DataFrame:
    """Forecast from saved trees, whatever their number: each live model joins its own leaves, and none is refitted.

    A prediction is the sum of the leaves whose feature ranges hold the last price,
    the one 7 back and the mean of the last 7; it is appended to the prices for
    the next step. Models without leaves and series with fewer than 7 usable prices give no rows.
    """
    live = live_models(versions, runs, "boosted_trees").select("name", "series_id", "version", "run_id")
    return _forecast_from_leaves(live, tree_leaves, history, horizon)


def _forecast_from_leaves(live: DataFrame, tree_leaves: DataFrame, history: DataFrame, horizon: int) -> DataFrame:
    """Recursive forecasts of ``live`` models (``name``, ``series_id``, ``version``) by the leaves of their ``run_id``."""
    leaf = F.struct("leaf_id", *saved_trees.BOUNDS, "value")
    # a saved model has a few thousand leaves; their order fixes that of the sum
    models = tree_leaves.join(live.select("run_id").distinct(), "run_id", "left_semi").groupBy("run_id").agg(
        F.sort_array(F.collect_list(leaf)).alias("leaves"))
    rows = usable_history(history, live)
    last = rows.groupBy("series_id").agg(F.max("date").alias("_last"))
    state = boosted_trees.last_values_state(rows.withColumn("scale", F.lit(1.0))).join(last, "series_id")
    mean7 = F.aggregate(F.slice("hist", -7, 7), F.lit(0.0), lambda total, v: total + v) / 7
    now = F.array(F.element_at("hist", -1), F.element_at("hist", -7), mean7)
    features = {f: F.col("_f")[i] for i, f in enumerate(saved_trees.FEATURES)}
    value = F.aggregate("leaves", F.lit(0.0), lambda total, x: total + F.when(
        saved_trees.holds(x, features), x["value"]).otherwise(0.0))

    out = live.join(models, "run_id").join(state, "series_id")
    for _ in range(horizon):
        out = out.withColumn("_f", now).withColumn("hist", F.concat("hist", F.array(value)))
    return out.select("name", "series_id", "version", "_last",
                      F.posexplode(F.slice("hist", 8, horizon)).alias("pos", "forecast")).select(
        "name", "series_id", (F.col("pos") + 1).cast("int").alias("step"),
        F.date_add("_last", F.col("pos") + 1).alias("date"), "forecast", F.col("version").cast("int").alias("version"))


def serve_boosted_trees(versions: DataFrame, runs: DataFrame, tree_leaves: DataFrame, history: DataFrame,
                        horizon: int = HORIZON, months: int = 6) -> DataFrame:
    """Forecast every tree-served series from its last seven usable prices, however old.

    Models with saved leaves are served as :func:`serve_saved_trees` does. Each of the others is refitted to its own
    series' latest ``months``, with lags from the whole history and the stored ``[trees, depth, learning_rate]`` (or
    default ones). All models are served by joins, whatever their number. Series with fewer than 8 usable
    prices and no saved model give no rows; :func:`unserved` tells them.
    """
    default = F.array(*[F.lit(x) for x in boosted_trees.TreeParams().as_list()])
    triple = F.when(F.size("params") >= 3, F.slice("params", 1, 3)).otherwise(default)
    lost = live_models(versions, runs, "boosted_trees").join(
        tree_leaves.select("run_id").distinct(), "run_id", "left_anti").withColumn("params", triple)
    recent = saved_trees.latest_months(saved_trees.price_features(usable_history(history, lost)), months)
    refitted = saved_trees.fit_leaves(lost, recent, least=1).select(
        saved_trees.leaf_number(F.col("tree"), F.col("leaf")), F.col("name").alias("run_id"), *saved_trees.BOUNDS, "value")
    again = lost.select("name", "series_id", "version", F.col("name").alias("run_id"))
    return serve_saved_trees(versions, runs, tree_leaves, history, horizon).unionByName(
        _forecast_from_leaves(again, refitted, history, horizon)).drop("name")


def production_forecast(versions: DataFrame, runs: DataFrame, tree_leaves: DataFrame, history: DataFrame,
                        horizon: int = HORIZON) -> DataFrame:
    """Every series' Production model, whatever its kind, applied to the latest history."""
    parts = [
        serve_moving_average(versions, runs, history, horizon).withColumn("model", F.lit("moving_average")),
        serve_sarima(versions, runs, history, horizon).drop("name").withColumn("model", F.lit("sarima")),
        serve_boosted_trees(versions, runs, tree_leaves, history, horizon).withColumn("model", F.lit("boosted_trees")),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
