"""Feed fetching: the backlog of provider days and a distributed backfill.

The backlog is a generated calendar per provider (``sequence`` + ``explode``)
anti-joined with the successful fetches, so its size is the answer's size and
no pairing of unrelated rows is ever formed.

Fetching runs in ``mapInPandas``: requests are spread over tasks and each task
calls an injected ``transport(provider, day) -> (status, body)``. The default
transport is an HTTP GET on a URL template; tests inject a fake one.
"""

from __future__ import annotations

import datetime as dt
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotecast.functions.dates import as_date
from quotecast.session import ship_package

Transport = Callable[[str, dt.date], "tuple[int, bytes | None]"]

FETCH_SCHEMA = T.StructType([
    T.StructField("provider", T.StringType()),
    T.StructField("load_date", T.DateType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("payload", T.BinaryType()),
])


def provider_days(providers: DataFrame, start: Column | str | dt.date, end: Column | str | dt.date) -> DataFrame:
    """One row per provider and calendar day from ``start`` to ``end`` inclusive, weekends included."""
    s, e = as_date(start), as_date(end)
    return providers.select(
        "provider", F.explode(F.when(s <= e, F.sequence(s, e, F.expr("INTERVAL 1 DAY")))).alias("load_date")
    )


def catalog_providers(series_catalog: DataFrame) -> DataFrame:
    return series_catalog.select("provider").where(F.col("provider").isNotNull()).distinct()


def fetch_backlog(feed_payloads: DataFrame, series_catalog: DataFrame,
                  start: str | dt.date | None = None, end: str | dt.date | None = None) -> DataFrame:
    """Provider days without a status-200 fetch, with the attempts made and the last status."""
    s = as_date(start) if start is not None else feed_payloads.select(F.min("load_date")).scalar()
    e = as_date(end) if end is not None else feed_payloads.select(F.max("load_date")).scalar()
    days = provider_days(catalog_providers(series_catalog), s, e)
    attempts = feed_payloads.groupBy("provider", "load_date").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max_by("status", F.struct("fetched_at", "fetch_id")).alias("last_status"),
        F.max(F.when(F.col("status") == 200, 1).otherwise(0)).alias("_ok"),
    )
    return (days.join(attempts, ["provider", "load_date"], "left")
            .where(F.coalesce(F.col("_ok"), F.lit(0)) == 0)
            .select("provider", "load_date", F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"),
                    F.col("last_status").cast("int").alias("last_status")))


class HttpTransport:
    """GET ``url_template.format(provider=..., day=...)``; a network error is status 0 with no body."""

    def __init__(self, url_template: str, timeout: float = 30.0):
        self.url_template = url_template
        self.timeout = timeout

    def __call__(self, provider: str, day: dt.date) -> tuple[int, bytes | None]:
        url = self.url_template.format(provider=provider, day=day)
        try:
            with urllib.request.urlopen(url, timeout=self.timeout) as resp:
                return int(resp.status), resp.read()
        except urllib.error.HTTPError as err:
            return int(err.code), None
        except (urllib.error.URLError, OSError):
            return 0, None


def _fetch_partitions(transport: Transport) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for provider, day in zip(pdf["provider"], pdf["load_date"]):
                status, body = transport(provider, day)
                # one reply at a time is in memory
                yield pd.DataFrame([(provider, day, pd.Timestamp.now(tz="UTC"), int(status), body)],
                                   columns=[f.name for f in FETCH_SCHEMA.fields])
    return run


def fetch_feeds(requests: DataFrame, transport: Transport, parallelism: int | None = None) -> DataFrame:
    """Fetch every requested ``(provider, load_date)`` and keep each reply with its status.

    Requests are hash-spread over ``parallelism`` tasks (default: the shuffle
    partition count) so fetches run concurrently without one task holding them
    all. Give the result a ``fetch_id`` and append it to the payload table.
    """
    ship_package(requests.sparkSession)
    n = parallelism or int(requests.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = requests.select("provider", "load_date").repartition(n, "provider", "load_date")
    return spread.mapInPandas(_fetch_partitions(transport), schema=FETCH_SCHEMA)


def with_fetch_ids(fetched: DataFrame, offset: int | Column = 0) -> DataFrame:
    """Attach unique increasing ``fetch_id`` values above ``offset`` without a single-partition sort."""
    off = offset if isinstance(offset, Column) else F.lit(int(offset))
    return fetched.withColumn("fetch_id", off + F.monotonically_increasing_id() + 1).select(
        "fetch_id", "provider", "load_date", "fetched_at", "status", "payload"
    )
