"""Streaming monthly mart: after each batch, rebuild the months it touched and the month after each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotecast import schemas
from quotecast.functions import month_start
from quotecast.plans.marts import rebuild_months
from quotecast.streaming.common import file_stream, run_batches
from quotecast.streaming.history_stream import current_history, upsert_batch


def mart_batch(batch: DataFrame, epoch: int, state: str, mart_path: str, compact_every: int = 20) -> None:
    spark = batch.sparkSession
    upsert_batch(batch, epoch, state, compact_every)
    months = batch.select(month_start("date").alias("month")).distinct()
    touched = months.unionByName(months.select(F.add_months("month", 1).alias("month"))).distinct()
    rebuild_months(spark, current_history(spark, state), touched, mart_path)


def stream_monthly_mart(spark: SparkSession, source: str, state: str, mart_path: str, checkpoint: str,
                        available_now: bool = True, compact_every: int = 20,
                        max_files_per_trigger: int | None = None):
    """Maintain the monthly mart at ``mart_path`` from landed quotes read as a stream."""
    stream = file_stream(spark, source, schemas.RAW_QUOTES, max_files_per_trigger)
    return run_batches(stream, lambda df, epoch: mart_batch(df, epoch, state, mart_path, compact_every),
                       checkpoint, available_now)
