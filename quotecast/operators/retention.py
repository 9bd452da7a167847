"""The rolling recent window."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotecast.functions import retention_cutoff


def recent_window(history: DataFrame, as_of: str | dt.date | Column, months: int = 6) -> DataFrame:
    """History rows dated on or after ``as_of`` minus ``months`` calendar months.

    There is no upper bound. The predicate is on the grouping key of the
    history aggregate, so Catalyst pushes it below the aggregate into the
    Parquet scan of the landed rows.
    """
    return history.where(F.col("date") >= retention_cutoff(as_of, months))
