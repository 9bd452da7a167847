import datetime as dt
import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from quotecast import schemas
from quotecast.operators import serving
from tests.test_registry import runs as make_runs
from tests.test_registry import versions as make_versions

HIST = "series_id string, date date, buy_price double, sell_price double"


def _history(spark, prices_by_series, start="2026-06-01"):
    base = dt.date.fromisoformat(start)
    rows = [(sid, base + dt.timedelta(days=i), float(p), float(p) + 1.0)
            for sid, prices in prices_by_series.items() for i, p in enumerate(prices)]
    return spark.createDataFrame(rows, HIST)


def _leaves(spark, rows=()):
    return spark.createDataFrame(list(rows), schemas.TREE_LEAVES)


def _registry(spark, entries):
    """``entries``: (series_id, model, params) live in Production as version 1 (made up for the test)."""
    run_rows = [(f"r-{s}", 1, s, m, 1.0) for s, m, _ in entries]
    r = make_runs(spark, run_rows)
    params = {f"r-{s}": p for s, _, p in entries}
    mapping = F.create_map(*[x for k, v in params.items() for x in (F.lit(k), F.array(*map(F.lit, v)))])
    r = r.withColumn("params", mapping[F.col("run_id")])
    v = make_versions(spark, [(s, 1, f"r-{s}", "Production") for s, _, _ in entries])
    return v, r


def test_each_production_model_is_applied_to_the_latest_history(spark):
    rng = np.random.default_rng(0)
    prices = {
        "ma.1": list(range(1, 41)),
        "sa.1": list(np.round(100 + np.cumsum(rng.normal(size=60)), 2)),
        "bt.1": list(np.round(50 + np.cumsum(rng.normal(size=60)), 2)),
    }
    hist = _history(spark, prices)
    versions, runs = _registry(spark, [("ma.1", "moving_average", [7.0]), ("sa.1", "sarima", [0.0, 0.0, 0.0, 0.0]),
                                       ("bt.1", "boosted_trees", [5.0, 2.0, 0.1])])
    out = serving.production_forecast(versions, runs, _leaves(spark), hist).collect()
    by = {}
    for r in out:
        by.setdefault(r.series_id, {})[r.step] = r
    assert set(by) == {"ma.1", "sa.1", "bt.1"} and all(sorted(v) == list(range(1, 15)) for v in by.values())
    assert {r.forecast for r in by["ma.1"].values()} == {37.0}
    last = dt.date(2026, 6, 1) + dt.timedelta(days=39)
    assert by["ma.1"][1].date == last + dt.timedelta(days=1) and by["ma.1"][14].date == last + dt.timedelta(days=14)
    y = np.array(prices["sa.1"], dtype=float)
    closed = [y[len(y) - 1 + h - 7 * int(np.ceil(h / 7))] + int(np.ceil(h / 7)) * (y[-1] - y[-8]) for h in range(1, 15)]
    assert [by["sa.1"][h].forecast for h in range(1, 15)] == pytest.approx(closed)
    assert all(np.isfinite(r.forecast) for r in by["bt.1"].values())
    assert {r.model for r in out if r.series_id == "bt.1"} == {"boosted_trees"}


def test_rarely_quoted_series_are_served_by_trees(spark):
    days = [dt.date(2024 + i // 12, i % 12 + 1, 1) for i in range(24)]
    rows = [("mo.1", day, 100.0 + i % 5, 101.0) for i, day in enumerate(days)]
    rows += [("few.1", day, 100.0, 101.0) for day in days[:6]]
    versions, runs = _registry(spark, [(s, "boosted_trees", [5.0, 2.0, 0.1]) for s in ("mo.1", "few.1")])
    out = serving.production_forecast(versions, runs, _leaves(spark), spark.createDataFrame(rows, HIST))
    got = out.collect()
    assert sorted((r.series_id, r.step) for r in got) == [("mo.1", i) for i in range(1, 15)]
    assert all(95 < r.forecast < 110 for r in got) and min(r.date for r in got) == dt.date(2025, 12, 2)
    assert [r.series_id for r in serving.unserved(versions, runs, out).collect()] == ["few.1"]


def test_hundreds_of_models_are_served_by_joins(spark):
    series = [f"s.{i}" for i in range(400)]
    versions, runs = _many(spark, series)
    days = spark.range(9).selectExpr("date_add(date'2026-06-01', cast(id as int)) date")
    hist = days.join(spark.createDataFrame([(s, float(i)) for i, s in enumerate(series)], "series_id string, buy_price double"))
    hist = hist.withColumn("sell_price", F.col("buy_price"))
    saved = _leaves(spark, [(1, f"r-{s}", *[None] * 6, 1000.0 + i) for i, s in enumerate(series) if i % 2])
    got = serving.serve_boosted_trees(versions, runs, saved, hist).where("step = 14").collect()
    # half the models have one constant leaf; the others are refitted to a constant price
    assert {r.series_id: r.forecast for r in got} == {s: 1000.0 + i if i % 2 else float(i) for i, s in enumerate(series)}


def _many(spark, series):
    """Tree models live for all of ``series`` (made up for the test)."""
    runs = make_runs(spark, [(f"r-{s}", 1, s, "boosted_trees", 1.0) for s in series])
    runs = runs.withColumn("params", F.array(F.lit(3.0), F.lit(2.0), F.lit(0.1)))
    return make_versions(spark, [(s, 1, f"r-{s}", "Production") for s in series]), runs
