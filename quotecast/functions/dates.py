"""Calendar expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(value: str | dt.date | Column) -> Column:
    """A date literal (or a column passed through)."""
    if isinstance(value, Column):
        return value
    return F.lit(str(value)).cast("date")


def month_start(c: Column | str) -> Column:
    """First day of the date's calendar month."""
    x = F.col(c) if isinstance(c, str) else c
    return F.trunc(x, "month")


def retention_cutoff(as_of: str | dt.date | Column, months: int = 6) -> Column:
    """``as_of`` minus ``months`` calendar months; a missing day becomes the month's last day."""
    base = as_date(as_of)
    return F.add_months(base, -months) if months else base
