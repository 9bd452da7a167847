"""Continuous feed landing.

Each micro-batch of fetches is parsed, the latest good fetch per provider day
is chosen, and it replaces the landed day only if it is later than the fetch
landed before, which an index of landed fetches records. Batch writes are
idempotent: the landing partitions are replaced before the index is appended,
so a replayed batch rewrites the same partitions and then finds its fetches
already indexed. The final landing equals the daily ingest over all fetches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotecast import schemas
from quotecast.sources import feed_xml, landing, tables
from quotecast.streaming.common import file_stream, run_batches


def _landed_index(spark: SparkSession, index_path: str, days: list) -> DataFrame | None:
    """Latest landed fetch per provider day, read only for the load days in ``days``.

    The index is partitioned by ``load_date``, so the day list prunes the scan
    to the partitions a batch can touch; the list holds at most one entry per
    calendar day, however many fetches the batch carries.
    """
    if not days or not tables.exists(spark, index_path):
        return None
    idx = spark.read.parquet(index_path).where(F.col("load_date").isin(days))
    return idx.groupBy("provider", "load_date").agg(F.max(F.struct("fetched_at", "fetch_id")).alias("_landed"))


def ingest_batch(batch: DataFrame, batch_id: int, landing_path: str, quarantine_path: str, index_path: str,
                 codes: Sequence[str]) -> None:
    spark = batch.sparkSession
    fetches = feed_xml.parse_fetches(batch, codes).persist()
    try:
        rejects = fetches.where(F.col("reason").isNotNull()).select("fetch_id", "provider", "load_date", "reason")
        # a batch that is run again after a stop replaces its own rejects
        tables.overwrite(rejects, f"{quarantine_path}/batch_id={batch_id}")
        chosen = feed_xml.latest_good_fetch(fetches).persist()
        days = [r["load_date"] for r in chosen.select("load_date").distinct().collect()]
        idx = _landed_index(spark, index_path, days)
        cand = chosen
        if idx is not None:
            cand = chosen.join(idx, ["provider", "load_date"], "left").where(
                F.col("_landed").isNull() | (F.struct("fetched_at", "fetch_id") > F.col("_landed"))
            ).drop("_landed")
        winners = cand.persist()
        try:
            landing.write_landing(feed_xml.landed_rows(winners), landing_path)
            tables.append(winners.select("provider", "load_date", "fetched_at", "fetch_id"), index_path,
                          partition_by=["load_date"], spread=True)
        finally:
            winners.unpersist()
            chosen.unpersist()
    finally:
        fetches.unpersist()


def stream_feed_ingest(spark: SparkSession, source: str, landing_path: str, quarantine_path: str,
                       index_path: str, checkpoint: str, codes: Sequence[str] = feed_xml.DEFAULT_CODES,
                       available_now: bool = True, max_files_per_trigger: int | None = None):
    """Land feed fetches from the file source at ``source`` as they arrive."""
    stream = file_stream(spark, source, schemas.FEED_PAYLOADS, max_files_per_trigger)
    return run_batches(
        stream, lambda df, epoch: ingest_batch(df, epoch, landing_path, quarantine_path, index_path, codes),
        checkpoint, available_now,
    )
