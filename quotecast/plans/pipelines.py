"""Composed jobs that run several steps over one materialised history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotecast import schemas
from quotecast.operators import marts, reports, serving
from quotecast.operators.retention import recent_window
from quotecast.plans.common import DEFAULT_AS_OF, history, out_dir, table
from quotecast.plans.marts import read_monthly
from quotecast.sources import tables


def daily_marts(spark: SparkSession, root: str, as_of: str | dt.date = DEFAULT_AS_OF,
                out: str | None = None) -> DataFrame:
    """The daily job: history, recent window, daily change and anomaly marts, and the monthly mart.

    The history is built once from the landed rows and written to the shared
    folder; every later step reads that table, so the dedup shuffle runs once
    and each step's lineage starts at a stored table (a lost executor costs a
    re-read, not a rebuild). Returns one row per written table with its row
    count.
    """
    base = out_dir(spark, out, "daily")
    tables.overwrite(history(spark, root), f"{base}/history", sort_by=["series_id", "date"])
    hist = tables.read_parquet(spark, f"{base}/history", schemas.HISTORY)
    tables.overwrite(recent_window(hist, as_of), f"{base}/recent", sort_by=["series_id", "date"])
    recent = tables.read_parquet(spark, f"{base}/recent", schemas.HISTORY)
    tables.overwrite(marts.daily_change(recent), f"{base}/daily_change")
    tables.overwrite(marts.anomalies(recent), f"{base}/anomalies")
    tables.replace_partitions(marts.monthly_stats(hist), f"{base}/monthly", ["month"], sort_by=["series_id"],
                              spread=True)
    counts = [
        spark.read.parquet(f"{base}/{name}").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table"), "rows")
        for name in ("history", "recent", "daily_change", "anomalies")
    ]
    counts.append(read_monthly(spark, f"{base}/monthly").agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit("monthly").alias("table"), "rows"))
    out_df = counts[0]
    for c in counts[1:]:
        out_df = out_df.unionByName(c)
    return out_df


def dashboard_refresh(spark: SparkSession, root: str, as_of: str | dt.date = DEFAULT_AS_OF, out: str | None = None) -> DataFrame:
    """Store the history and the current forecasts once, build the dashboard's datasets from them, return the headlines.

    Writes ``history``, ``forecast``, ``daily_change``, ``monthly_metrics``, ``timeline`` and ``headline``, each replaced in full.
    """
    base = out_dir(spark, out, "dashboard")
    tables.overwrite(history(spark, root), f"{base}/history", sort_by=["series_id", "date"])
    hist = tables.read_parquet(spark, f"{base}/history", schemas.HISTORY)
    tables.overwrite(serving.current_forecast(table(spark, root, "forecast_runs")), f"{base}/forecast")
    forecast = spark.read.parquet(f"{base}/forecast")
    recent = recent_window(hist, as_of)
    tables.overwrite(marts.daily_change(recent), f"{base}/daily_change")
    tables.overwrite(marts.monthly_metric_series(marts.monthly_stats(hist, with_spread=True)), f"{base}/monthly_metrics")
    tables.overwrite(reports.timeline(recent, forecast), f"{base}/timeline")
    summary = reports.recent_summary(recent).select(
        "series_id", F.col("days").alias("recent_days"), F.col("avg_buy_price").alias("recent_avg_buy"))
    headline = reports.date_bounds(hist).drop("rows")
    for part in (summary, reports.history_summary(hist), reports.forecast_headline(recent, forecast)):
        headline = headline.join(part, "series_id", "left")
    tables.overwrite(headline, f"{base}/headline")
    return spark.read.parquet(f"{base}/headline")
