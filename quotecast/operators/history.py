"""From landed quote rows to one quote per series and day.

A quote can be landed several times: a landing read twice (exact copies), a
load day landed again hours later (same ``load_date``, later ``landed_at``)
and a quote landed again on a later load day. The history keeps, per
``(series_id, date)``, the row with the earliest ``load_date`` and, within it,
the latest ``landed_at``.

The choice is an aggregate (``min_by`` over one ordering number), not a window:
Spark computes it partially on the map side before the shuffle, so a key
repeated millions of times (a landing read over and over) collapses to one
row per map task instead of landing in one reducer.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotecast.functions import is_usable

KEY = ["series_id", "date"]


def landing_order() -> Column:
    """Least for the kept landing of a quote: earliest load day, then latest ``landed_at``.

    Both fit one decimal number, which Spark keeps in a hash aggregate; choosing by a
    struct would sort all landed rows.
    """
    day = F.unix_date("load_date").cast("decimal(10,0)") * F.lit(Decimal(10**19))
    return day - F.unix_micros("landed_at").cast("decimal(19,0)")


def _kept(column: str) -> Column:
    return F.min_by(column, landing_order()).alias(column)


def history_with_landing(raw: DataFrame) -> DataFrame:
    """The kept row per ``(series_id, date)`` with its ``load_date`` and ``landed_at``."""
    return raw.groupBy(*KEY).agg(*map(_kept, ("buy_price", "sell_price", "load_date", "landed_at")))


def history_build(raw: DataFrame) -> DataFrame:
    """One quote per series and day; prices (nulls and NaN included) as landed."""
    return raw.groupBy(*KEY).agg(_kept("buy_price"), _kept("sell_price"))


def first_landings(raw: DataFrame) -> DataFrame:
    """:func:`history_build` with the ``load_date`` of the kept row, which is always the earliest."""
    return raw.groupBy(*KEY).agg(_kept("buy_price"), _kept("sell_price"), F.min("load_date").alias("load_date"))


def merge_landings(rows: DataFrame) -> DataFrame:
    """Reduce rows that carry ``load_date``/``landed_at`` (landed or already kept) to the kept one.

    The rule is a minimum under :func:`landing_order`, so it is associative:
    merging batch by batch, in any order, gives :func:`history_build` of the union.
    """
    return history_with_landing(rows)


def raw_quote_checks(raw: DataFrame) -> DataFrame:
    """Landed rows unfit for the marts, with the first failing check as ``reason``."""
    reason = (
        F.when(~is_usable("buy_price"), F.lit("missing_buy"))
        .when(~is_usable("sell_price"), F.lit("missing_sell"))
        .when((F.col("buy_price") <= 0) | (F.col("sell_price") <= 0), F.lit("non_positive"))
        .when(F.col("date") > F.col("load_date"), F.lit("future_date"))
    )
    return (raw.select("series_id", "load_date", "date", "buy_price", "sell_price", "landed_at",
                       reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def quote_revisions(raw: DataFrame) -> DataFrame:
    """Quotes whose landings disagree on the price pair, and the landing the history keeps.

    Two aggregation levels instead of ``count(DISTINCT ...)``: first per
    landing (copies collapse map-side), then per quote. Distinct price pairs
    are detected with ``min`` and ``max`` of the pair, whose ordering treats
    null as equal to null and NaN as equal to NaN.
    """
    pair = F.struct("buy_price", "sell_price")
    per_landing = raw.groupBy(*KEY, "load_date", "landed_at").agg(
        F.min(pair).alias("lo"), F.max(pair).alias("hi"), F.first(pair).alias("any_pair")
    )
    per_quote = per_landing.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("landings"),
        F.min("load_date").alias("first_load"),
        F.max("load_date").alias("last_load"),
        F.min("lo").alias("lo"),
        F.max("hi").alias("hi"),
        F.min_by("any_pair", landing_order()).alias("kept"),
    )
    return per_quote.where(~F.col("lo").eqNullSafe(F.col("hi"))).select(
        *KEY, "landings", "first_load", "last_load",
        F.col("kept.buy_price").alias("kept_buy"), F.col("kept.sell_price").alias("kept_sell"),
    )
