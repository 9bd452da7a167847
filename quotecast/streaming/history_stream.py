"""Streaming history upkeep: an upsert by merge on read.

Each micro-batch is reduced to its kept row per ``(series_id, date)`` (with
``load_date`` and ``landed_at``) and written to its own ``epoch=<n>`` folder,
replaced if the batch is replayed. The history is the kept-row rule applied to
the latest snapshot plus the batch folders after it; the rule is a minimum, so
the order of batches never matters and the result equals a batch build over
all input. Every ``compact_every`` epochs a new snapshot is written to a
folder of its own, so no write ever goes to a path being read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotecast import schemas
from quotecast.operators import history as hist
from quotecast.sources import tables
from quotecast.streaming.common import file_stream, run_batches

STATE_COLUMNS = ["series_id", "date", "buy_price", "sell_price", "load_date", "landed_at"]


def _latest_snapshot(spark: SparkSession, state: str) -> tuple[DataFrame | None, int]:
    path = f"{state}/snapshots"
    if not tables.exists(spark, path):
        return None, -1
    snaps = spark.read.parquet(path)
    last = snaps.select(F.max("upto")).first()[0]
    if last is None:
        return None, -1
    return snaps.where(F.col("upto") == last).select(*STATE_COLUMNS), int(last)


def merged_state(spark: SparkSession, state: str) -> DataFrame:
    """Kept rows (with landing columns) over the latest snapshot and the batches after it."""
    snap, upto = _latest_snapshot(spark, state)
    parts = []
    if snap is not None:
        parts.append(snap)
    if tables.exists(spark, f"{state}/batches"):
        parts.append(spark.read.parquet(f"{state}/batches").where(F.col("epoch") > upto).select(*STATE_COLUMNS))
    if not parts:
        return spark.createDataFrame([], schemas.RAW_QUOTES).select(*STATE_COLUMNS)
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return hist.merge_landings(rows)


def current_history(spark: SparkSession, state: str) -> DataFrame:
    """The history as of the last processed batch."""
    return merged_state(spark, state).select(*hist.KEY, "buy_price", "sell_price")


def upsert_batch(batch: DataFrame, epoch: int, state: str, compact_every: int = 20) -> None:
    spark = batch.sparkSession
    reduced = hist.merge_landings(batch).withColumn("epoch", F.lit(int(epoch)))
    tables.replace_partitions(reduced, f"{state}/batches", ["epoch"], sort_by=hist.KEY)
    if compact_every and epoch > 0 and epoch % compact_every == 0:
        snap = merged_state(spark, state).withColumn("upto", F.lit(int(epoch)))
        tables.replace_partitions(snap, f"{state}/snapshots", ["upto"], sort_by=hist.KEY)


def history_stream_catch_up(spark: SparkSession, source: str, state: str, checkpoint: str,
                            available_now: bool = True, compact_every: int = 20,
                            max_files_per_trigger: int | None = None):
    """Read landed quotes from the file source at ``source`` and keep the history in ``state`` current."""
    stream = file_stream(spark, source, schemas.RAW_QUOTES, max_files_per_trigger)
    return run_batches(stream, lambda df, epoch: upsert_batch(df, epoch, state, compact_every),
                       checkpoint, available_now)
