"""The raw landing: one folder per load day and provider, gzip Parquet."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotecast.session import job_dir
from quotecast.sources import feed_xml, tables

PARTITIONS = ["load_date", "provider"]


def land_rows(feed_payloads: DataFrame, codes: Sequence[str] = feed_xml.DEFAULT_CODES) -> tuple[DataFrame, DataFrame]:
    """Landed rows (latest good fetch per provider day) and the quarantined fetches."""
    return split_fetches(feed_xml.parse_fetches(feed_payloads, codes))


def split_fetches(fetches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """:func:`land_rows` from parsed fetches."""
    chosen = feed_xml.latest_good_fetch(fetches)
    rejects = fetches.where(fetches.reason.isNotNull()).select("fetch_id", "provider", "load_date", "reason")
    return feed_xml.landed_rows(chosen), rejects


def write_landing(rows: DataFrame, root: str) -> None:
    """Replace the landed provider days present in ``rows``; days without rows get no partition."""
    tables.create_partitions(rows, root, PARTITIONS, sort_by=["series_id", "date"], compression="gzip")


def land_raw_quotes(feed_payloads: DataFrame, landing_root: str, quarantine_root: str,
                    codes: Sequence[str] = feed_xml.DEFAULT_CODES) -> None:
    """Parse each provider's fetched documents and land the chosen fetch's rows per requested day.

    The documents are parsed once, into a table in the shared folder that both results are written from.
    """
    spark = feed_payloads.sparkSession
    parsed = f"{job_dir(spark, 'parsed_feeds')}/fetches"
    tables.overwrite(feed_xml.parse_fetches(feed_payloads, codes), parsed)
    rows, rejects = split_fetches(tables.read_parquet(spark, parsed))
    write_landing(rows, landing_root)
    tables.create_partitions(rejects, quarantine_root, PARTITIONS)


def never_landed(archived: DataFrame, landed: DataFrame) -> DataFrame:
    """The ``archived`` rows whose series and day have no landed row, whatever its price or load day.

    Archived rows that repeat are all kept. Only landed rows of the archive's span are read.
    """
    first, last = archived.agg(F.min("date"), F.max("date")).first()
    span = landed.where(F.col("date").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    return archived.join(span.select("series_id", "date"), ["series_id", "date"], "left_anti")


def append_missing(rows: DataFrame, root: str) -> None:
    """Add ``rows`` to the landing of their load day and provider as further files; landed files stay as they are."""
    tables.append(rows, root, partition_by=PARTITIONS, sort_by=["series_id", "date"], compression="gzip", spread=True)
