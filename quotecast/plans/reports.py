"""Dashboard dataset jobs and served-forecast checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from quotecast.operators import catalog, reports, serving
from quotecast.plans.common import DEFAULT_AS_OF, history, recent, table


def recent_summary(spark: SparkSession, root: str, as_of: str | dt.date = DEFAULT_AS_OF) -> DataFrame:
    return reports.recent_summary(recent(spark, root, as_of))


def history_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.history_summary(history(spark, root))


def history_range(spark: SparkSession, root: str, lo: str | dt.date = "2026-01-01",
                  hi: str | dt.date = "2026-12-31") -> DataFrame:
    return reports.date_range(history(spark, root), lo, hi)


def date_bounds(spark: SparkSession, root: str) -> DataFrame:
    return reports.date_bounds(history(spark, root))


def history_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    return reports.approx_quantiles(history(spark, root))


def current_forecast(spark: SparkSession, root: str) -> DataFrame:
    return serving.current_forecast(table(spark, root, "forecast_runs"))


def actual_forecast_timeline(spark: SparkSession, root: str, as_of: str | dt.date = DEFAULT_AS_OF) -> DataFrame:
    return reports.timeline(recent(spark, root, as_of), current_forecast(spark, root))


def forecast_headline(spark: SparkSession, root: str, as_of: str | dt.date = DEFAULT_AS_OF) -> DataFrame:
    return reports.forecast_headline(recent(spark, root, as_of), current_forecast(spark, root))


def forecast_vs_actual(spark: SparkSession, root: str) -> DataFrame:
    return serving.forecast_vs_actual(table(spark, root, "forecast_runs"), history(spark, root))


def forecast_accuracy(spark: SparkSession, root: str) -> DataFrame:
    return serving.forecast_accuracy(forecast_vs_actual(spark, root))


def instrument_labels(spark: SparkSession, root: str) -> DataFrame:
    return catalog.instrument_labels(table(spark, root, "instruments"))


def series_coverage(spark: SparkSession, root: str) -> DataFrame:
    return catalog.series_coverage(table(spark, root, "series_catalog"), history(spark, root))


def forecast_drift(spark: SparkSession, root: str) -> DataFrame:
    return serving.forecast_drift(table(spark, root, "forecast_runs"))


def best_offers(spark: SparkSession, root: str) -> DataFrame:
    return reports.best_offers(history(spark, root), table(spark, root, "series_catalog"))
