"""Feed documents to quote rows.

A document is XML whose root holds ``Record`` elements with attributes
``Date`` (dd.MM.yyyy) and ``Code`` and child elements ``Buy`` and ``Sell``
holding decimal-comma numbers. A strict parser reads each document once and
gives its records as an array: one row per fetch, no shuffle. Validation uses
higher-order array functions on that array, so a fetch is accepted or set aside
whole without exploding it first.

Names count exactly as written. A document may declare and use entities of its own; one
that expands them beyond the parser's limit is malformed, as is one with text or a second
root behind the root element, an undefined entity, or a byte that its declared encoding does not have.
"""

from __future__ import annotations

from collections.abc import Sequence
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from quotecast.session import ship_package

FIELDS = ("Date", "Code", "Buy", "Sell")
RECORDS = ArrayType(StructType([StructField(name, StringType()) for name in FIELDS]))
RECORDS_ARROW = pa.list_(pa.struct([(name, pa.string()) for name in FIELDS]))
DEFAULT_CODES = ("1",)
_NUMBER = r"^-?[0-9]+(,[0-9]+)?$"
_DATE = r"^[0-9]{2}\.[0-9]{2}\.[0-9]{4}$"
_SPACE = r"(?U)^\s+|\s+$"


def document_records(body: bytes | None) -> list[dict[str, str | None]] | None:
    """The ``Record`` elements of a well-formed document; null for any other body.

    A missing attribute or element is null, an empty element an empty text.
    """
    if body is None:
        return None
    try:
        root = ElementTree.fromstring(body)
    except (ElementTree.ParseError, LookupError, ValueError):
        return None
    return [{"Date": r.get("Date"), "Code": r.get("Code"),
             **{name: None if (e := r.find(name)) is None else e.text or "" for name in ("Buy", "Sell")}}
            for r in root.findall("Record")]


@F.arrow_udf(RECORDS)
def read_documents(payload: pa.Array) -> pa.Array:
    return pa.array([document_records(body) for body in payload.to_pylist()], RECORDS_ARROW)


def _trim(c: Column) -> Column:
    return F.regexp_replace(c, _SPACE, "")


def _bad_record(r: Column) -> Column:
    buy, sell, date = _trim(r["Buy"]), _trim(r["Sell"]), r["Date"]
    good_date = date.rlike(_DATE) & F.try_to_date(date, "dd.MM.yyyy").isNotNull()
    ok = date.isNotNull() & buy.isNotNull() & sell.isNotNull() & good_date & buy.rlike(_NUMBER) & sell.rlike(_NUMBER)
    return ~F.coalesce(ok, F.lit(False))


def _number(c: Column) -> Column:
    return F.translate(_trim(c), ",", ".").try_cast("double")


def spread_documents(payloads: DataFrame) -> DataFrame:
    """Spread documents over all cores when the scan yields fewer splits than that.

    Parsing costs far more per row than reading, so a table stored as one
    unsplittable file would otherwise be parsed by a single task. Inputs
    that already arrive in many splits are left as they are (no shuffle).
    """
    cores = payloads.sparkSession.sparkContext.defaultParallelism
    if payloads.rdd.getNumPartitions() < cores:
        return payloads.repartition(cores)
    return payloads


def parse_fetches(payloads: DataFrame, codes: Sequence[str] = DEFAULT_CODES) -> DataFrame:
    """One row per status-200 fetch with ``records`` (kept quote rows) and ``reason`` (null when readable).

    ``reason`` is 'malformed' for a null, undecodable or ill-formed body and
    'bad_record' when a record of a listed code lacks or mangles a field.
    Records of other codes are never checked.
    """
    ship_package(payloads.sparkSession)
    code_arr = F.array(*[F.lit(str(c)) for c in codes])
    parsed = spread_documents(payloads.where(F.col("status") == 200)).select(
        "fetch_id", "provider", "load_date", "fetched_at", read_documents("payload").alias("_records"))
    kept = F.filter(F.coalesce("_records", F.array()), lambda r: F.array_contains(code_arr, r["Code"]))
    malformed = F.col("_records").isNull()
    reason = (F.when(malformed, F.lit("malformed"))
              .when(F.exists("_kept", _bad_record), F.lit("bad_record")))
    records = F.transform("_kept", lambda r: F.struct(
        F.concat(F.col("provider"), F.lit("."), r["Code"]).alias("series_id"),
        F.try_to_date(r["Date"], "dd.MM.yyyy").alias("date"),
        _number(r["Buy"]).alias("buy_price"),
        _number(r["Sell"]).alias("sell_price"),
    ))
    # records are only converted for readable fetches, and with null-safe casts
    return parsed.withColumn("_kept", kept).withColumn("reason", reason).select(
        "fetch_id", "provider", "load_date", "fetched_at", "reason",
        F.when(F.col("reason").isNull(), records).alias("records"),
    )


def parse_feed_payloads(payloads: DataFrame, codes: Sequence[str] = DEFAULT_CODES) -> DataFrame:
    """Quote rows of every readable status-200 fetch (reruns included); set-aside fetches give none."""
    fetches = parse_fetches(payloads, codes)
    return fetches.where(F.col("reason").isNull()).select(
        "fetch_id", "load_date", F.inline("records")
    ).select("fetch_id", "series_id", "load_date", "date", "buy_price", "sell_price")


def feed_rejects(payloads: DataFrame, codes: Sequence[str] = DEFAULT_CODES) -> DataFrame:
    """Status-200 fetches that the parser sets aside, with the reason."""
    return parse_fetches(payloads, codes).where(F.col("reason").isNotNull()).select(
        "fetch_id", "provider", "load_date", "reason"
    )


def latest_good_fetch(fetches: DataFrame) -> DataFrame:
    """Per provider and load day, the latest fetch that parsed and yielded rows.

    The fetch is chosen on its keys alone: ``max_by`` is an aggregate with
    map-side partials, so a provider day that was fetched very many times still
    reduces within each map task. The records join only for the chosen fetches.
    """
    good = fetches.where(F.col("reason").isNull() & (F.size("records") > 0))
    chosen = good.groupBy("provider", "load_date").agg(F.max_by("fetch_id", F.struct("fetched_at", "fetch_id")).alias("fetch_id"))
    return good.join(chosen, ["provider", "load_date", "fetch_id"], "left_semi").select(
        "provider", "load_date", "fetch_id", "fetched_at", "records")


def landed_rows(chosen: DataFrame) -> DataFrame:
    """Explode chosen fetches into landed quote rows, keeping ``provider`` for partitioning."""
    return chosen.select("provider", "load_date", F.inline("records")).select(
        "series_id", "load_date", "date", "buy_price", "sell_price", "provider"
    )
