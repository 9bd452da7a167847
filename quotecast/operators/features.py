"""Holdout split, lag features and forecast calendars.

Lags, the holdout and the weekly season count rows, not days: gaps in the
quote calendar are never filled. Every window is partitioned by the series
key, so one shuffle serves the split and all the features.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotecast.functions import is_usable

KEYS = ("series_id",)
HORIZON = 14


def usable_rows(rows: DataFrame) -> DataFrame:
    """Rows whose buy price is neither null nor NaN."""
    return rows.where(is_usable("buy_price"))


def ranked_holdout(recent: DataFrame, horizon: int = HORIZON, keys: Sequence[str] = KEYS) -> DataFrame:
    """Usable rows of series with more than ``horizon`` of them, with ``rev`` (1 = latest) and ``n``."""
    g = Window.partitionBy(*keys)
    wd = g.orderBy(F.desc("date"))
    return (usable_rows(recent)
            .select(*keys, "date", "buy_price",
                    F.row_number().over(wd).alias("rev"), F.count(F.lit(1)).over(g).alias("n"))
            .where(F.col("n") > horizon))


def with_split(ranked: DataFrame, horizon: int = HORIZON) -> DataFrame:
    test = F.col("rev") <= horizon
    return ranked.withColumn("split", F.when(test, "test").otherwise("train")).withColumn(
        "step", F.when(test, F.lit(horizon + 1) - F.col("rev")).cast("int")
    )


def holdout_split(recent: DataFrame, horizon: int = HORIZON, keys: Sequence[str] = KEYS) -> DataFrame:
    """The last ``horizon`` usable rows of each series are 'test' (step 1..horizon), the rest 'train'."""
    return with_split(ranked_holdout(recent, horizon, keys), horizon).select(
        *keys, "date", "buy_price", "split", "step"
    )


def lag_features(split_rows: DataFrame, keys: Sequence[str] = KEYS, include_current: bool = True) -> DataFrame:
    """``lag1``, ``lag7`` and a 7-row rolling mean over train and test together.

    With ``include_current`` the mean covers this row and the 6 before it;
    without it, the 7 rows before it, which keeps the target out of its own
    features. Rows lacking any feature are dropped.
    """
    w = Window.partitionBy(*keys).orderBy("date")
    frame = w.rowsBetween(-6, 0) if include_current else w.rowsBetween(-7, -1)
    mean7 = F.when(F.count("buy_price").over(frame) == 7, F.avg("buy_price").over(frame))
    cols = [c for c in split_rows.columns if c not in (*keys, "date", "buy_price")]
    return (split_rows.select(*keys, "date", "buy_price",
                              F.lag("buy_price", 1).over(w).alias("lag1"),
                              F.lag("buy_price", 7).over(w).alias("lag7"),
                              mean7.alias("rolling_mean7"), *cols)
            .where(F.col("lag1").isNotNull() & F.col("lag7").isNotNull() & F.col("rolling_mean7").isNotNull()))


def lag_matrix(rows: DataFrame, n_lags: int = 12, keys: Sequence[str] = KEYS) -> DataFrame:
    """``y`` and ``lag_1`` .. ``lag_n`` of the usable buy prices; the first ``n`` rows are dropped."""
    w = Window.partitionBy(*keys).orderBy("date")
    lags = [F.lag("buy_price", i).over(w).alias(f"lag_{i}") for i in range(1, n_lags + 1)]
    return (usable_rows(rows).select(*keys, "date", F.col("buy_price").alias("y"), *lags)
            .where(F.col(f"lag_{n_lags}").isNotNull()))


def future_dates(history: DataFrame, horizon: int = HORIZON, keys: Sequence[str] = KEYS) -> DataFrame:
    """The ``horizon`` calendar days after each series' last date, weekends included."""
    last = history.groupBy(*keys).agg(F.max("date").alias("_last"))
    return last.select(*keys, F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"), "_last").select(
        *keys, F.col("step").cast("int").alias("step"), F.date_add("_last", F.col("step")).alias("date")
    )


def last_k(rows: DataFrame, k: int = 7, keys: Sequence[str] = KEYS) -> DataFrame:
    """The ``k`` latest rows per series (all when fewer), ranked 1 for the latest.

    The literal limit lets Spark insert a partial per-group limit before the
    shuffle, so only ``k`` rows per series and map task cross the network.
    """
    wd = Window.partitionBy(*keys).orderBy(F.desc("date"))
    return (rows.select(*keys, "date", F.row_number().over(wd).alias("rank"), "buy_price", "sell_price")
            .where(F.col("rank") <= k))
