"""History, recent window and mart jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotecast import schemas
from quotecast.functions import month_start
from quotecast.functions.dates import as_date
from quotecast.operators import catch_up
from quotecast.operators import history as hist
from quotecast.operators import marts
from quotecast.plans.common import DEFAULT_AS_OF, history, out_dir, recent, table
from quotecast.sources import tables

# the mart as stored: data columns, then the partition column
MONTHLY_SCHEMA = T.StructType(
    [T.StructField("series_id", T.StringType())]
    + [T.StructField(c, T.DoubleType()) for c in
       ["avg_buy_price", "avg_sell_price", "min_buy_price", "max_buy_price", "volatility", "median_buy_price",
        "q1_buy_price", "q3_buy_price", "iqr_buy_price", "month_return"]]
    + [T.StructField("trend_direction", T.StringType()), T.StructField("above_avg_days", T.LongType()),
       T.StructField("max_drawdown", T.DoubleType()), T.StructField("month", T.DateType())]
)


def history_build(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Build the full history and write it ordered by series and date."""
    path = out_dir(spark, out, "history")
    tables.overwrite(history(spark, root).orderBy("series_id", "date"), path)
    return tables.read_parquet(spark, path, schemas.HISTORY)


def recent_window(spark: SparkSession, root: str, as_of: str | dt.date = DEFAULT_AS_OF,
                  out: str | None = None) -> DataFrame:
    """Replace the recent table in full from the history (never from itself)."""
    path = out_dir(spark, out, "recent")
    tables.overwrite(recent(spark, root, as_of), path, sort_by=["series_id", "date"])
    return tables.read_parquet(spark, path, schemas.HISTORY)


def daily_change(spark: SparkSession, root: str, as_of: str | dt.date = DEFAULT_AS_OF,
                 out: str | None = None) -> DataFrame:
    path = out_dir(spark, out, "daily_change")
    tables.overwrite(marts.daily_change(recent(spark, root, as_of)), path)
    return spark.read.parquet(path)


def anomalies(spark: SparkSession, root: str, as_of: str | dt.date = DEFAULT_AS_OF,
              out: str | None = None) -> DataFrame:
    path = out_dir(spark, out, "anomalies")
    tables.overwrite(marts.anomalies(recent(spark, root, as_of)), path)
    return spark.read.parquet(path)


def history_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return marts.anomalies(history(spark, root))


def recent_price_stats(spark: SparkSession, root: str, as_of: str | dt.date = DEFAULT_AS_OF) -> DataFrame:
    return marts.price_stats(recent(spark, root, as_of))


def _write_monthly(monthly: DataFrame, path: str) -> None:
    # one file per month: a month of the mart holds one row per series
    tables.replace_partitions(monthly, path, ["month"], sort_by=["series_id"], spread=True)


def read_monthly(spark: SparkSession, path: str) -> DataFrame:
    return tables.read_parquet(spark, path, MONTHLY_SCHEMA).select(*schemas.MONTHLY_COLUMNS)


def monthly_stats(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Build the monthly mart over the whole history, partitioned by month."""
    path = out_dir(spark, out, "monthly")
    _write_monthly(marts.monthly_stats(history(spark, root)), path)
    return read_monthly(spark, path)


def monthly_spread(spark: SparkSession, root: str) -> DataFrame:
    return marts.monthly_spread(history(spark, root))


def monthly_metric_series(spark: SparkSession, root: str) -> DataFrame:
    return marts.monthly_metric_series(marts.monthly_stats(history(spark, root), with_spread=True))


def rebuild_months(spark: SparkSession, history_df: DataFrame, months: DataFrame, mart_path: str) -> DataFrame:
    """Rebuild the given months of the mart from the history and replace only those partitions.

    ``months`` has one ``month`` column (first days). The history is cut to
    those months and the ones before them (for the month-over-month return)
    with a broadcast semi join: the set has at most one row per calendar
    month, so its size is bounded by the calendar, not by the data. Months in
    the set that now have no rows are emptied.
    """
    wanted = spark.createDataFrame(months.select("month").distinct().collect(), "month date")
    first = wanted.agg(F.add_months(F.min("month"), -1)).first()[0]
    # a bound on the grouping key passes the history's aggregate and prunes the scan of landed rows
    history_df = history_df.where(F.col("date") >= F.lit(first))
    needed = wanted.unionByName(wanted.select(F.add_months("month", -1).alias("month"))).distinct()
    cut = (history_df.withColumn("_m", month_start("date"))
           .join(F.broadcast(needed.withColumnRenamed("month", "_m")), "_m", "left_semi").drop("_m"))
    # kept for the write and for the list of rebuilt months (one row per series and month)
    rebuilt = marts.monthly_stats(cut).join(F.broadcast(wanted), "month", "left_semi").persist()
    try:
        _write_monthly(rebuilt, mart_path)
        present = set(tables.partition_values(spark, mart_path, "month"))
        gone = wanted.join(rebuilt.select("month").distinct(), "month", "left_anti")
        empty_now = [str(r["month"]) for r in gone.collect() if str(r["month"]) in present]
    finally:
        rebuilt.unpersist()
    tables.clear_partitions(spark, mart_path, MONTHLY_SCHEMA, "month", empty_now)
    return read_monthly(spark, mart_path).join(F.broadcast(wanted), "month", "left_semi").select(
        *schemas.MONTHLY_COLUMNS
    )


def touched_months(raw: DataFrame, since: str | dt.date) -> DataFrame:
    """Months of quotes landed on or after ``since``, and the month after each."""
    m = raw.where(F.col("load_date") >= as_date(since)).select(month_start("date").alias("month")).distinct()
    return m.unionByName(m.select(F.add_months("month", 1).alias("month"))).distinct()


def monthly_refresh(spark: SparkSession, root: str, since: str | dt.date = "2026-12-01",
                    out: str | None = None) -> DataFrame:
    """Refresh every month touched by loads since ``since`` and the month after each."""
    path = out_dir(spark, out, "monthly")
    raw = table(spark, root, "raw_quotes")
    return rebuild_months(spark, hist.history_build(raw), touched_months(raw, since), path)


def month_range(spark: SparkSession, first_month: str | dt.date, last_month: str | dt.date) -> DataFrame:
    first, last = month_start(as_date(first_month)), month_start(as_date(last_month))
    return spark.range(1).select(F.explode(F.when(first <= last, F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))))
                                 .alias("month"))


def monthly_backfill(spark: SparkSession, root: str, first_month: str | dt.date = "1998-01-01",
                     last_month: str | dt.date = "2026-12-01", out: str | None = None) -> DataFrame:
    """Rebuild the mart for a range of calendar months."""
    path = out_dir(spark, out, "monthly")
    return rebuild_months(spark, history(spark, root), month_range(spark, first_month, last_month), path)


def raw_day_read(spark: SparkSession, root: str, day: str | dt.date = "2026-12-31") -> DataFrame:
    return tables.read_raw_day(table(spark, root, "raw_quotes"), day)


def raw_quote_checks(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Validate landed rows and write the failing ones to a quarantine table."""
    path = out_dir(spark, out, "raw_quarantine")
    tables.overwrite(hist.raw_quote_checks(table(spark, root, "raw_quotes")), path)
    return spark.read.parquet(path)


def quote_revisions(spark: SparkSession, root: str) -> DataFrame:
    return hist.quote_revisions(table(spark, root, "raw_quotes"))


def history_catch_up(spark: SparkSession, root: str, processed_through: str | dt.date = "2026-11-30",
                     out: str | None = None) -> DataFrame:
    """Append every landing that the history at ``out`` lacks.

    Where there is no history yet, it is first built from the load days up to ``processed_through``.
    """
    base = out_dir(spark, out, "history_catch_up")
    raw = table(spark, root, "raw_quotes")
    if not tables.exists(spark, f"{base}/history"):
        early = raw.where(F.col("load_date") <= as_date(processed_through))
        tables.overwrite(hist.history_build(early), f"{base}/history", sort_by=hist.KEY)
        tables.overwrite(catch_up.landed_days(early), f"{base}/progress")
    return catch_up.catch_up(spark, raw, f"{base}/history", f"{base}/progress")
