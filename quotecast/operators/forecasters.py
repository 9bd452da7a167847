"""Holdout forecasters: moving average, seasonal ARIMA and boosted trees.

All of them read the ranked holdout (``rev`` = 1 for the latest usable row,
``n`` usable rows per series) and never see a test price when forecasting.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotecast.operators import sarima
from quotecast.session import ship_package
from quotecast.operators.features import HORIZON, KEYS, with_split

FORECAST_COLUMNS = ["step", "date", "actual", "forecast"]


def _test_rows(ranked: DataFrame, keys: Sequence[str], horizon: int) -> DataFrame:
    return with_split(ranked, horizon).where(F.col("split") == "test")


def moving_average_holdout(ranked: DataFrame, window: int = 7, horizon: int = HORIZON,
                           keys: Sequence[str] = KEYS) -> DataFrame:
    """The mean of the last ``window`` training prices (all when fewer), at every test step."""
    g = Window.partitionBy(*keys)
    ranked = ranked.where(F.col("rev") <= horizon + window)
    in_window = F.col("rev") > horizon
    fc = F.avg(F.when(in_window, F.col("buy_price"))).over(g)
    return (_test_rows(ranked.withColumn("forecast", fc), keys, horizon)
            .select(*keys, "step", "date", F.col("buy_price").alias("actual"), "forecast"))


def seasonal_difference_holdout(ranked: DataFrame, horizon: int = HORIZON, keys: Sequence[str] = KEYS,
                                season: int = 7) -> DataFrame:
    """Closed-form seasonal ARIMA forecast with zero coefficients.

    ``forecast(h) = y[T + h - s k] + k (y[T] - y[T - s])``, ``k = ceil(h / s)``,
    from the last ``s + 1`` training prices; needs at least ``s + 1`` of them.
    """
    g = Window.partitionBy(*keys)
    tail = F.when((F.col("rev") > horizon) & (F.col("rev") <= horizon + season + 1),
                  F.struct(F.col("rev"), F.col("buy_price")))
    ranked = ranked.withColumn("_tail", F.map_from_entries(F.collect_list(tail).over(g)))
    k = F.ceil(F.col("step") / F.lit(season))
    last = F.element_at("_tail", F.lit(horizon + 1))
    back = F.element_at("_tail", F.lit(horizon + 1 + season))
    base = F.element_at("_tail", (F.lit(horizon + 1) + F.lit(season) * k - F.col("step")).cast("int"))
    return (_test_rows(ranked.where(F.col("n") >= horizon + season + 1), keys, horizon)
            .select(*keys, "step", "date", F.col("buy_price").alias("actual"),
                    (base + k * (last - back)).alias("forecast")))


def spread_series(rows: DataFrame, tasks_per_core: int = 4) -> DataFrame:
    """Hash the series over a fixed number of tasks before per-series Python work.

    The rows are few bytes but each series costs a model fit, so the
    adaptive coalescing of small shuffles, which packs them into a handful of
    tasks, is bypassed with an explicit partition count. The grouping that
    follows reuses this partitioning.
    """
    n = rows.sparkSession.sparkContext.defaultParallelism * tasks_per_core
    return rows.repartition(n, "series_id")


def series_prices(ranked: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """One row per series: its training prices in ``known``, oldest first, and its rows of the last ``horizon`` in ``test``.

    A series' recent window is bounded by the calendar, so a row stays small, and a task fits many series in one call.
    """
    rows = spread_series(ranked.select("series_id", "date", "buy_price", "rev")).groupBy("series_id").agg(
        F.sort_array(F.collect_list(F.struct("date", "buy_price", "rev"))).alias("_rows"))
    known = F.transform(F.filter("_rows", lambda r: r["rev"] > horizon), lambda r: r["buy_price"])
    return rows.select("series_id", known.alias("known"), F.filter("_rows", lambda r: r["rev"] <= horizon).alias("test"))


def test_forecasts(fitted: DataFrame, horizon: int = HORIZON, carry: Sequence[str] = ()) -> DataFrame:
    """A row per test row of :func:`series_prices`, with its step's value of ``forecasts``."""
    step = (F.lit(horizon + 1) - F.col("_test.rev")).cast("int")
    return fitted.select("series_id", "forecasts", *carry, F.explode("test").alias("_test")).select(
        "series_id", step.alias("step"), "_test.date", F.col("_test.buy_price").alias("actual"),
        F.element_at("forecasts", step).alias("forecast"), *carry)


def sarima_holdout(ranked: DataFrame, horizon: int = HORIZON, min_train: int = sarima.MIN_TRAIN) -> DataFrame:
    """Fit the seasonal ARIMA per series on its training prices and forecast the test rows.

    Output carries the fitted ``params``.
    """
    ship_package(ranked.sparkSession)

    @F.pandas_udf("forecasts array<double>, params array<double>")
    def fit(known: pd.Series) -> pd.DataFrame:
        params = sarima.fit_many(known.tolist())
        found = [sarima.forecast(y, p, horizon) for y, p in zip(known, params)]
        for i, forecast in enumerate(found):
            if not np.isfinite(forecast).all():
                params[i] = 0
                found[i] = sarima.forecast(known.iloc[i], params[i], horizon)
        return pd.DataFrame({"forecasts": found, "params": list(params)})

    each = series_prices(ranked.where(F.col("n") >= horizon + min_train), horizon)
    fitted = each.withColumn("_fit", fit("known")).select("series_id", "test", "_fit.*")
    return test_forecasts(fitted, horizon, ["params"])
