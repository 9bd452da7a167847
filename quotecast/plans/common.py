"""Shared loading steps for the jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from quotecast.operators import history as hist
from quotecast.operators.retention import recent_window
from quotecast.session import job_dir
from quotecast.sources.tables import read_table

DEFAULT_AS_OF = "2026-12-31"


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def history(spark: SparkSession, root: str) -> DataFrame:
    """The price history built from the landed rows under ``root``."""
    return hist.history_build(table(spark, root, "raw_quotes"))


def recent(spark: SparkSession, root: str, as_of: str | dt.date = DEFAULT_AS_OF) -> DataFrame:
    return recent_window(history(spark, root), as_of)


def out_dir(spark: SparkSession, out: str | None, name: str) -> str:
    return out if out else job_dir(spark, name)
