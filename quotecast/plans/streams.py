"""Run the streaming jobs over the tables under a root folder until all input is processed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from quotecast import schemas
from quotecast.plans.common import out_dir
from quotecast.plans.ingest import read_landing
from quotecast.plans.marts import MONTHLY_SCHEMA, read_monthly
from quotecast.sources import feed_xml, tables
from quotecast.streaming import feed_ingest, history_stream, monthly_stream


def stream_feed_ingest(spark: SparkSession, root: str, codes: Sequence[str] = feed_xml.DEFAULT_CODES,
                       out: str | None = None) -> DataFrame:
    base = out_dir(spark, out, "stream_landing")
    feed_ingest.stream_feed_ingest(spark, tables.table_path(root, "feed_payloads"), f"{base}/raw",
                                   f"{base}/quarantine", f"{base}/index", f"{base}/checkpoint", codes)
    return read_landing(spark, f"{base}/raw")


def history_stream_catch_up(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    base = out_dir(spark, out, "stream_history")
    history_stream.history_stream_catch_up(spark, tables.table_path(root, "raw_quotes"), f"{base}/state",
                                           f"{base}/checkpoint")
    return history_stream.current_history(spark, f"{base}/state")


def stream_monthly_mart(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    base = out_dir(spark, out, "stream_monthly")
    monthly_stream.stream_monthly_mart(spark, tables.table_path(root, "raw_quotes"), f"{base}/state",
                                       f"{base}/monthly", f"{base}/checkpoint")
    if not tables.exists(spark, f"{base}/monthly"):
        return spark.createDataFrame([], MONTHLY_SCHEMA).select(*schemas.MONTHLY_COLUMNS)
    return read_monthly(spark, f"{base}/monthly")
