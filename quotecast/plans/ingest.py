"""Feed ingest jobs: backlog, backfill fetch, parse, quarantine and landing."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotecast import schemas
from quotecast.plans.common import out_dir, table
from quotecast.sources import feed_fetch, feed_xml, landing, tables

DEFAULT_CODES = feed_xml.DEFAULT_CODES


def fetch_backlog(spark: SparkSession, root: str, start: str | dt.date | None = None,
                  end: str | dt.date | None = None) -> DataFrame:
    return feed_fetch.fetch_backlog(table(spark, root, "feed_payloads"), table(spark, root, "series_catalog"),
                                    start, end)


def feed_fetch_backfill(spark: SparkSession, root: str, transport: feed_fetch.Transport,
                        start: str | dt.date, end: str | dt.date, out: str | None = None) -> DataFrame:
    """Fetch every catalog provider's feed for each day from ``start`` to ``end`` and store the replies."""
    path = out_dir(spark, out, "feed_payloads")
    providers = feed_fetch.catalog_providers(table(spark, root, "series_catalog"))
    fetched = feed_fetch.fetch_feeds(feed_fetch.provider_days(providers, start, end), transport)
    known = table(spark, root, "feed_payloads").select("fetch_id")
    if tables.exists(spark, path):
        known = known.unionAll(tables.read_parquet(spark, path).select("fetch_id"))
    last = known.agg(F.max("fetch_id")).first()[0] or 0
    tables.append(feed_fetch.with_fetch_ids(fetched, last), path, partition_by=["load_date"], spread=True)
    return tables.read_parquet(spark, path).select(*[f.name for f in schemas.FEED_PAYLOADS.fields])


def parse_feed_payloads(spark: SparkSession, root: str, codes: Sequence[str] = DEFAULT_CODES) -> DataFrame:
    return feed_xml.parse_feed_payloads(table(spark, root, "feed_payloads"), codes)


def feed_rejects(spark: SparkSession, root: str, codes: Sequence[str] = DEFAULT_CODES) -> DataFrame:
    return feed_xml.feed_rejects(table(spark, root, "feed_payloads"), codes)


def land_raw_quotes(spark: SparkSession, root: str, codes: Sequence[str] = DEFAULT_CODES,
                    out: str | None = None) -> DataFrame:
    """Land the latest good fetch of each provider day as gzip Parquet under ``load_date/provider``."""
    base = out_dir(spark, out, "landing")
    landing.land_raw_quotes(table(spark, root, "feed_payloads"), f"{base}/raw", f"{base}/quarantine", codes)
    return read_landing(spark, f"{base}/raw")


def read_landing(spark: SparkSession, path: str) -> DataFrame:
    if not tables.exists(spark, path):
        return spark.createDataFrame([], schemas.LANDED)
    return tables.read_many_partitions(spark, path, schemas.LANDED, "load_date")


def landing_repair(spark: SparkSession, root: str, codes: Sequence[str] = DEFAULT_CODES, out: str | None = None) -> DataFrame:
    """Land the quotes that archived feed documents hold but that were never landed, and return them.

    Landed are the rows of ``raw_quotes`` and those of the landing at ``out``, to which the missing
    ones are added: a second run with the same ``out`` finds and adds none.
    """
    path, work = out_dir(spark, out, "landing"), out_dir(spark, None, "landing_repair")
    tables.overwrite(feed_xml.parse_fetches(table(spark, root, "feed_payloads"), codes), f"{work}/fetches")
    archived, _ = landing.split_fetches(tables.read_parquet(spark, f"{work}/fetches"))
    landed = table(spark, root, "raw_quotes").select("series_id", "date").unionByName(
        read_landing(spark, path).select("series_id", "date"))
    tables.overwrite(landing.never_landed(archived, landed), f"{work}/missing")
    missing = tables.read_parquet(spark, f"{work}/missing")
    landing.append_missing(missing, path)
    return missing.select(*[f.name for f in schemas.LANDED.fields])
