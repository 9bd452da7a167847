import datetime as dt
import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from quotecast.operators import features, forecasters
from tests.conftest import series


def ramp(spark, n=40, sid="p.1"):
    return series(spark, list(range(1, n + 1)), sid=sid)


def test_holdout_split_of_the_ramp(spark):
    rows = features.holdout_split(ramp(spark)).orderBy("date").collect()
    assert [r.buy_price for r in rows if r.split == "train"] == list(range(1, 27))
    test = [r for r in rows if r.split == "test"]
    assert [r.buy_price for r in test] == list(range(27, 41)) and [r.step for r in test] == list(range(1, 15))
    assert features.holdout_split(series(spark, list(range(14)))).count() == 0


def test_lag_features_of_the_ramp(spark):
    rows = features.lag_features(features.holdout_split(ramp(spark))).orderBy("date").collect()
    assert len(rows) == 33 and sum(r.split == "train" for r in rows) == 19
    assert (rows[0].buy_price, rows[0].lag1, rows[0].lag7, rows[0].rolling_mean7) == (8, 7, 1, 5)


def test_lag_matrix_of_the_ramp(spark):
    rows = features.lag_matrix(ramp(spark)).orderBy("date").collect()
    assert len(rows) == 28 and (rows[0].y, rows[0].lag_1, rows[0].lag_12) == (13, 12, 1)


def test_future_dates_run_on_calendar_days(spark):
    df = series(spark, [1.0], dates=["2024-02-09"])
    rows = features.future_dates(df).orderBy("step").collect()
    assert [str(r.date) for r in rows] == [str(dt.date(2024, 2, 10) + dt.timedelta(days=i)) for i in range(14)]


def test_last_k_keeps_all_rows_of_short_series(spark):
    df = series(spark, [1, 2, 3], sid="a.1").unionByName(ramp(spark, 10, sid="b.1"))
    rows = features.last_k(df, 7).collect()
    assert sum(r.series_id == "a.1" for r in rows) == 3 and sum(r.series_id == "b.1" for r in rows) == 7
    assert max(r.buy_price for r in rows if r.rank == 1 and r.series_id == "b.1") == 10


def test_seasonal_difference_of_the_ramp_is_exact(spark):
    rows = forecasters.seasonal_difference_holdout(features.ranked_holdout(ramp(spark))).orderBy("step").collect()
    assert [r.forecast for r in rows] == [float(x) for x in range(27, 41)]


def _simulate(params, n, seed):
    """A made-up seasonal ARIMA path with known coefficients."""
    a, sa, m, sm = params
    rng = np.random.default_rng(seed)
    e = rng.normal(size=n)
    w = np.zeros(n)
    for t in range(8, n):
        w[t] = (a * w[t - 1] + sa * w[t - 7] - a * sa * w[t - 8]
                + e[t] + m * e[t - 1] + sm * e[t - 7] + m * sm * e[t - 8])
    y = np.zeros(n + 8)
    for t in range(8, n + 8):
        y[t] = w[t - 8] + y[t - 1] + y[t - 7] - y[t - 8]
    return y


def _shift_test_prices(df, shift):
    """The same series with its last 14 prices moved, so a forecast that peeks would change."""
    last = df.agg(F.max("date")).first()[0]
    cut = last - dt.timedelta(days=13)
    return df.withColumn("buy_price", F.when(F.col("date") >= F.lit(cut), F.col("buy_price") + shift)
                         .otherwise(F.col("buy_price")))


def _noisy(spark, n, sid, seed):
    rng = np.random.default_rng(seed)
    return series(spark, list(np.round(100 + np.cumsum(rng.normal(size=n)), 2)), sid=sid)


def test_sarima_forecasts_ignore_test_prices(spark):
    df = _noisy(spark, 60, "a.1", 1).unionByName(_noisy(spark, 50, "b.1", 2))
    base = forecasters.sarima_holdout(features.ranked_holdout(df)).orderBy("series_id", "step").collect()
    moved = forecasters.sarima_holdout(features.ranked_holdout(_shift_test_prices(df, 50.0))).orderBy(
        "series_id", "step").collect()
    assert len(base) == 28
    assert [r.forecast for r in base] == pytest.approx([r.forecast for r in moved])
    assert all(np.isfinite(r.forecast) for r in base)
