"""Append-only history catch-up over landed load days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotecast import schemas
from quotecast.operators import history as hist
from quotecast.sources import tables


LANDING = ["load_date", "provider"]


def _provider() -> Column:
    """Series ids are ``<provider>.<code>``."""
    return F.regexp_extract("series_id", r"^(.*)\.", 1)


def pending_rows(raw: DataFrame, processed_days: DataFrame | None) -> DataFrame:
    """Landed rows of provider days not yet recorded as processed; a provider may land a day late."""
    if processed_days is None:
        return raw
    return raw.withColumn("provider", _provider()).join(processed_days, LANDING, "left_anti").drop("provider")


def landed_days(raw: DataFrame) -> DataFrame:
    """The provider days that ``raw`` has rows of."""
    return raw.select("load_date", _provider().alias("provider")).distinct()


def new_history_rows(raw: DataFrame, processed_days: DataFrame | None, existing: DataFrame | None) -> DataFrame:
    """Kept rows from pending load days for the ``(series_id, date)`` pairs the history lacks."""
    cand = hist.history_build(pending_rows(raw, processed_days))
    if existing is None:
        return cand
    lo = cand.select(F.min("date")).scalar()
    keys = existing.select(*hist.KEY).where(F.col("date") >= lo)
    return cand.join(keys, hist.KEY, "left_anti")


def catch_up(spark: SparkSession, raw: DataFrame, history_path: str, progress_path: str) -> DataFrame:
    """Append to the history every pair first landed on an unprocessed day, then record those days.

    Existing rows are never rewritten. A rerun, or a resume after a stop at
    any point, adds nothing twice: new pairs are anti-joined against what the
    history already holds, and the day log only says what need not be read.
    """
    existing = tables.read_parquet(spark, history_path, schemas.HISTORY) if tables.exists(spark, history_path) else None
    processed = spark.read.parquet(progress_path) if tables.exists(spark, progress_path) else None
    pending_days = landed_days(pending_rows(raw, processed))
    new = new_history_rows(raw, processed, existing)
    tables.append(new, history_path, sort_by=hist.KEY)
    tables.append(pending_days, progress_path)
    return tables.read_parquet(spark, history_path, schemas.HISTORY)
