"""Dashboard datasets: headlines, ranges, bounds, timelines and percentiles.

Each is a lazy DataFrame, so a date filter applied by the caller still reaches
the scan. Headline figures round as ``rint(x * 100) / 100`` (ties to even);
their means come from exact sums, so a mean on a tie rounds the same way on
every run.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotecast.functions import clean_price, exact_mean, is_usable, round_half_even
from quotecast.functions.dates import as_date

KEYS = ("series_id",)


def recent_summary(recent: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Mean usable buy price to 2 places and number of quote days per series."""
    return recent.groupBy(*keys).agg(
        round_half_even(exact_mean(clean_price("buy_price")), 2).alias("avg_buy_price"),
        F.count(F.lit(1)).alias("days"),
    )


def history_summary(history: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Minimum, maximum, mean and sample deviation of usable buy prices, to 2 places."""
    buy = clean_price("buy_price")
    return history.groupBy(*keys).agg(
        round_half_even(F.min(buy), 2).alias("min_buy"),
        round_half_even(F.max(buy), 2).alias("max_buy"),
        round_half_even(exact_mean(buy), 2).alias("avg_buy"),
        round_half_even(F.stddev_samp(buy), 2).alias("std_buy"),
    )


def date_range(rows: DataFrame, lo: str | dt.date, hi: str | dt.date) -> DataFrame:
    """Rows with ``lo <= date <= hi``; empty when ``lo`` is after ``hi``."""
    return rows.where(F.col("date").between(as_date(lo), as_date(hi)))


def date_bounds(history: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    return history.groupBy(*keys).agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"), F.count(F.lit(1)).alias("rows")
    )


def timeline(recent: DataFrame, forecast: DataFrame) -> DataFrame:
    """Actual recent buy prices and current forecasts in one frame, tagged by ``type``."""
    actual = recent.select("series_id", "date", F.lit("actual").alias("type"), "buy_price")
    fc = forecast.select("series_id", "date", F.lit("forecast").alias("type"),
                         F.col("forecast").alias("buy_price"))
    return actual.unionByName(fc)


def forecast_headline(recent: DataFrame, forecast: DataFrame) -> DataFrame:
    """Latest actual, first and last forecast per forecast series, to 2 places."""
    last = recent.groupBy("series_id").agg(F.max_by(clean_price("buy_price"), "date").alias("last_actual"))
    ends = forecast.groupBy("series_id").agg(
        F.min_by("forecast", "date").alias("first_forecast"), F.max_by("forecast", "date").alias("last_forecast")
    )
    return ends.join(last, "series_id", "left").select(
        "series_id",
        round_half_even("last_actual", 2).alias("last_actual"),
        round_half_even("first_forecast", 2).alias("first_forecast"),
        round_half_even("last_forecast", 2).alias("last_forecast"),
    )


QUANTILES = (0.01, 0.25, 0.5, 0.75, 0.99)


def approx_quantiles(history: DataFrame, quantiles: Sequence[float] = QUANTILES, accuracy: int = 10000,
                     keys: Sequence[str] = KEYS) -> DataFrame:
    """Approximate buy-price percentiles per series from mergeable sketches.

    ``percentile_approx`` keeps a bounded summary per group and merges partial
    summaries across map tasks, so a very long series never needs a full sort.
    The rank error is at most ``n / accuracy``.
    """
    buy = clean_price("buy_price")
    names = [f"p{int(round(q * 100)):02d}" for q in quantiles]
    agg = history.groupBy(*keys).agg(
        F.count(buy).alias("n"), F.percentile_approx(buy, list(quantiles), accuracy).alias("_p")
    ).where(F.col("n") >= 1)
    return agg.select(*keys, "n", *[F.col("_p")[i].alias(n) for i, n in enumerate(names)])


def best_offers(history: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per instrument, currency and day: the best price to sell and to buy at, who quotes it, and the median.

    Only usable prices above zero count. Equal offers go to the first provider by name.
    """
    quotes = history.join(catalog.select("series_id", "provider", "code", "currency"), "series_id")
    buy, sell = (F.when(is_usable(c) & (F.col(c) > 0), F.col(c)) for c in ("buy_price", "sell_price"))
    quotes = quotes.select("code", "currency", "date", "provider", buy.alias("buy"), sell.alias("sell")).where(
        "buy is not null or sell is not null")
    best_buy = F.min(F.when(F.col("buy").isNotNull(), F.struct((-F.col("buy")).alias("price"), "provider")))
    best_sell = F.min(F.when(F.col("sell").isNotNull(), F.struct(F.col("sell").alias("price"), "provider")))
    return quotes.groupBy("code", "currency", "date").agg(
        F.count_distinct("provider").alias("providers"), best_buy.alias("b"), best_sell.alias("s"),
        F.median("buy").alias("median_buy"),
    ).select("code", "currency", "date", "providers", (-F.col("b.price")).alias("best_buy"),
             F.col("b.provider").alias("best_buy_provider"), F.col("s.price").alias("best_sell"),
             F.col("s.provider").alias("best_sell_provider"), "median_buy")
