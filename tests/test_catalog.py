import datetime as dt
import os

import pytest

from quotecast.operators import catalog


def test_instrument_labels_normalise_spacing_and_case(spark):
    # made-up instrument names with the kinds of untidiness the feed carries
    rows = [("1", "  GOLD ", "metal", "g", 2), ("2", "silver  bar", "metal", None, 2), ("3", "ЗОЛОТО банк", "metal", "g", 2)]
    df = spark.createDataFrame(rows, "code string, name string, kind string, unit string, decimals int")
    got = {r.code: r.label for r in catalog.instrument_labels(df).collect()}
    assert got == {"1": "Gold", "2": "Silver Bar", "3": "Золото Банк"}


def test_series_coverage_flags_quotes_outside_the_listing(spark):
    cat = spark.createDataFrame(
        [("a.1", "a", "1", dt.date(2024, 1, 2), None), ("b.1", "b", "1", dt.date(2024, 1, 1), dt.date(2024, 1, 3)),
         ("c.1", "c", "1", dt.date(2024, 1, 1), None), ("d.1", "d", "1", dt.date(2024, 1, 1), None)],
        "series_id string, provider string, code string, listed_on date, delisted_on date")
    hist = spark.createDataFrame(
        [("a.1", dt.date(2024, 1, 1), 1.0, 1.0), ("b.1", dt.date(2024, 1, 3), 1.0, 1.0),
         ("d.1", dt.date(2024, 1, 5), 1.0, 1.0)],
        "series_id string, date date, buy_price double, sell_price double")
    got = {r.series_id: (r.status, r.rows) for r in catalog.series_coverage(cat, hist).collect()}
    assert got == {"a.1": ("before_listing", 1), "b.1": ("after_delisting", 1), "c.1": ("no_quotes", 0),
                   "d.1": ("ok", 1)}
