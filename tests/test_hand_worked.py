"""Answers worked out by hand for cases that the stored tables lack."""

import datetime as dt

import numpy as np
import pytest

from quotecast import schemas
from quotecast.operators import catalog, catch_up, history, reports, serving
from quotecast.plans.marts import month_range
from quotecast.sources import feed_fetch, feed_xml
from quotecast.streaming.feed_ingest import ingest_batch
from tests.conftest import d, raw_rows, series

RECORD = '<Record Date="{date}" Code="{code}"><Buy> 5,5 </Buy><Sell>6</Sell></Record>'


def document(encoding="utf-8", date="05.01.2026", code="1", name="x", pad="", behind=""):
    root = f'<Quotes name="{name}">{RECORD.format(date=date, code=code)}</Quotes>'
    return f'<?xml version="1.0" {pad} encoding="{encoding}"?>{root}{behind}'.encode(encoding)


@pytest.mark.parametrize("body, rows, reason", [
    (document(), 1, None),
    (document("windows-1251", name="Банк", pad=" " * 400), 1, None),
    (document("windows-1250", name="Ž"), 1, None),
    (document("iso-8859-5", name="Банк"), 1, None),
    (document("utf-16", name="Банк"), 1, None),
    (document(behind=" text"), 0, "malformed"),
    (document(behind="<Quotes/>"), 0, "malformed"),
    (document(name="&nbsp;"), 0, "malformed"),
    (document("utf-8", name="é").replace("é".encode(), b"\xe9"), 0, "malformed"),
    (document(code=" 1 "), 0, None),
    (document(date=" 05.01.2026"), 0, "bad_record"),
    (None, 0, "malformed"),
])
def test_feed_documents(spark, body, rows, reason):
    fetch = (1, "p", d("2026-01-05"), dt.datetime(2026, 1, 5), 200, body)
    got = feed_xml.parse_fetches(spark.createDataFrame([fetch], schemas.FEED_PAYLOADS)).first()
    assert (got.reason, len(got.records or [])) == (reason, rows)
    assert not rows or (got.records[0].buy_price, got.records[0].sell_price) == (5.5, 6.0)


def test_the_history_is_a_hash_aggregate(spark):
    raw = raw_rows(spark, [("p.1", "2024-01-02", "2024-01-01", 1.0, 2.0, "2024-01-02 10:00:00"),
                           ("p.1", "2024-01-02", "2024-01-01", 3.0, None, "2024-01-02 11:00:00"),
                           ("p.1", "2024-01-03", "2024-01-01", 5.0, 6.0, "2024-01-03 09:00:00")])
    built = history.history_build(raw)
    assert [(r.buy_price, r.sell_price) for r in built.collect()] == [(3.0, None)]
    plan = built._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_reversed_ranges_are_empty(spark):
    providers = spark.createDataFrame([("p",)], "provider string")
    assert feed_fetch.provider_days(providers, "2026-01-02", "2026-01-01").count() == 0
    assert feed_fetch.provider_days(providers, "2026-01-01", "2026-01-02").count() == 2
    assert month_range(spark, "2026-03-01", "2026-01-01").count() == 0


def test_a_provider_that_lands_late_is_caught_up(spark, scratch):
    row = lambda p: (f"{p}.1", "2024-01-02", "2024-01-01", 1.0, 2.0, "2024-01-02 10:00:00")
    paths = f"{scratch}/history", f"{scratch}/progress"
    assert catch_up.catch_up(spark, raw_rows(spark, [row("a")]), *paths).count() == 1
    both = raw_rows(spark, [row("a"), row("b")])
    assert {r.series_id for r in catch_up.catch_up(spark, both, *paths).collect()} == {"a.1", "b.1"}
    assert catch_up.catch_up(spark, both, *paths).count() == 2


def test_a_replayed_batch_repeats_no_reject(spark, scratch):
    fetch = (1, "p", d("2026-01-05"), dt.datetime(2026, 1, 5), 200, b"<broken")
    batch = spark.createDataFrame([fetch], schemas.FEED_PAYLOADS)
    for _ in range(2):
        ingest_batch(batch, 7, f"{scratch}/raw", f"{scratch}/quarantine", f"{scratch}/index", ["1"])
    assert spark.read.parquet(f"{scratch}/quarantine").count() == 1


def test_labels_lose_leading_tabs(spark):
    df = spark.createDataFrame([("1", "\t gold  BAR ", "metal", None, 2)], schemas.INSTRUMENTS)
    assert catalog.instrument_labels(df).first().label == "Gold Bar"


def slow_sarima(y, params, steps):
    """The model's equations, one index at a time from 1."""
    a, A, m, M = params
    n, y = len(y), dict(enumerate(y, 1))
    w, e = {t: 0.0 for t in range(1, 9)}, {t: 0.0 for t in range(1, 9)}
    for t in range(9, n + steps + 1):
        told = a * w[t - 1] + A * w[t - 7] - a * A * w[t - 8] + m * e[t - 1] + M * e[t - 7] + m * M * e[t - 8]
        w[t] = y[t] - y[t - 1] - y[t - 7] + y[t - 8] if t <= n else told
        e[t] = w[t] - told
        y[t] = y[t - 1] + y[t - 7] - y[t - 8] + w[t]
    return [y[n + h] for h in range(1, steps + 1)]


def live(spark, kinds):
    """A live model for each (series, kind, params)."""
    at = dt.datetime(2026, 1, 1)
    runs = [(s, 1, s, k, 1, "FINISHED", 1.0, 1.0, p, None, at) for s, k, p in kinds]
    versions = [(f"forecast/{s}", 2, s, "Production", s, at) for s, _, _ in kinds]
    return spark.createDataFrame(versions, schemas.MODEL_VERSIONS), spark.createDataFrame(runs, schemas.MODEL_RUNS)


def test_sarima_serves_eight_prices_and_tells_the_rest(spark):
    good = [0.1, 0.2, 0.3, 0.4]
    versions, runs = live(spark, [("a.1", "sarima", good), ("b.1", "sarima", good), ("c.1", "sarima", [1.0, 0.0, 0.0, 0.0])])
    prices = [float(p) for p in (5, 6, 7, 5, 4, 6, 8, 9)]
    hist = series(spark, prices, sid="a.1").union(series(spark, prices[:7], sid="b.1")).union(
        series(spark, prices, sid="c.1"))
    got = serving.serve_sarima(versions, runs, hist)
    rows = got.orderBy("step").collect()
    assert [r.forecast for r in rows] == pytest.approx(slow_sarima(prices, good, 14))
    assert {(r.name, r.version) for r in rows} == {("forecast/a.1", 2)} and rows[0].date == d("2024-01-09")
    assert {r.series_id for r in serving.unserved(versions, runs, got).collect()} == {"b.1", "c.1"}


def test_saved_trees_at_any_number_of_models(spark):
    names = [f"s{i}.1" for i in range(70)]
    versions, runs = live(spark, [(n, "boosted_trees", [2.0, 1.0, 0.1]) for n in [*names, "lost.1", "short.1"]])
    leaves = []
    for i, n in enumerate([*names, "short.1"]):
        open_ = [None] * 6
        leaves += [(3 * i, n, *open_, float(i)), (3 * i + 1, n, None, 10.0, *open_[2:], 1.0),
                   (3 * i + 2, n, 10.0, float("nan"), *open_[2:], 2.0)]
    rows = [(n, d("2024-01-01") + dt.timedelta(days=k), 9.0, None) for n in [*names, "lost.1"] for k in range(7)]
    hist = spark.createDataFrame([*rows, ("short.1", d("2024-01-01"), 9.0, None)], schemas.HISTORY)
    got = serving.serve_saved_trees(versions, runs, spark.createDataFrame(leaves, schemas.TREE_LEAVES), hist)
    by = {(r.series_id, r.step): r.forecast for r in got.collect()}
    want = {}
    for i, n in enumerate(names):
        lag1 = 9.0
        for step in range(1, 15):
            lag1 = want[n, step] = i + (1.0 if lag1 < 10 else 2.0)
    assert by == want


def test_best_offers(spark):
    cat = spark.createDataFrame([(f"{p}.1", p, "1", "EUR", d("2024-01-01"), None, None) for p in "abcd"],
                                schemas.SERIES_CATALOG)
    day = d("2024-01-05")
    rows = [("b.1", day, 5.0, 7.0), ("a.1", day, 5.0, 8.0), ("c.1", day, 2.0, float("nan")), ("d.1", day, 0.0, None),
            ("x.1", day, 99.0, 0.1)]
    got = reports.best_offers(spark.createDataFrame(rows, schemas.HISTORY), cat).collect()
    assert [tuple(r) for r in got] == [("1", "EUR", day, 3, 5.0, "a", 7.0, "b", 5.0)]
