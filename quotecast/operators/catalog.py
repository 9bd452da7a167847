"""Reference data checks: instrument labels and series coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def instrument_labels(instruments: DataFrame) -> DataFrame:
    """One display label per instrument code: white space trimmed and collapsed, then title case.

    Letters outside ASCII are kept; only spacing and case are normalised.
    """
    label = F.initcap(F.lower(F.trim(F.regexp_replace("name", r"\s+", " "))))
    return instruments.select("code", label.alias("label"), "kind", "unit", "decimals")


def series_coverage(catalog: DataFrame, history: DataFrame) -> DataFrame:
    """Each catalog series with its first and last history date and how they sit against its listing.

    ``status`` is 'no_quotes' when the series has no history row,
    'before_listing' when it has quotes before ``listed_on``, 'after_delisting'
    when it has quotes on or after ``delisted_on``, else 'ok'.
    """
    bounds = history.groupBy("series_id").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"), F.count(F.lit(1)).alias("rows"))
    joined = catalog.select("series_id", "provider", "code", "listed_on", "delisted_on").join(
        bounds, "series_id", "left")
    status = (F.when(F.col("first_date").isNull(), "no_quotes")
              .when(F.col("first_date") < F.col("listed_on"), "before_listing")
              .when(F.col("delisted_on").isNotNull() & (F.col("last_date") >= F.col("delisted_on")),
                    "after_delisting")
              .otherwise("ok"))
    return joined.select("series_id", "provider", "code", "listed_on", "delisted_on", "first_date", "last_date",
                         F.coalesce("rows", F.lit(0)).alias("rows"), status.alias("status"))
