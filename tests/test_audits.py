"""Laws of the audit jobs: late landings, rolled-back models, the price index and the dashboard's tables."""

import os

import pytest

from quotecast.operators import restatements
from quotecast.plans import pipelines, registry
from quotecast.plans.common import history, table
from tests.conftest import d, ts


def test_only_first_landings_after_the_month_restate_it(spark):
    rows = [("a", d("2026-01-31"), d("2026-01-31"), 10.0), ("a", d("2026-02-02"), d("2026-02-02"), 12.0),
            ("a", d("2026-01-30"), d("2026-02-03"), 20.0),  # late: January's mean was 10, so February first went up
            ("a", d("2026-02-03"), d("2026-03-01"), 6.0),
            ("a", d("2026-02-02"), d("2026-03-05"), 99.0)]  # landed again: the first landing stands
    raw = spark.createDataFrame([(*r[:3], r[3], r[3], ts("2026-04-01")) for r in rows],
                                "series_id string, date date, load_date date, buy_price double, sell_price double, landed_at timestamp")
    got = sorted(tuple(r) for r in restatements.monthly_restatements(raw).collect())
    assert got == [("a", d("2026-01-01"), 1, 10.0, 15.0, "flat", "flat"),
                   ("a", d("2026-02-01"), 1, 12.0, 9.0, "down", "down")]


def test_degraded_models_are_rolled_back(spark, data_root, scratch):
    root = os.path.join(data_root, "sf0.001")
    path = f"{scratch}/versions"
    found = {r.name: r for r in registry.rollback_degraded(spark, root, limit=0.0, out=path).collect()}
    before = {(r.name, r.version): r.stage for r in table(spark, root, "model_versions").collect()}
    after = {(r.name, r.version): r.stage for r in spark.read.parquet(path).collect()}
    assert found and after.keys() == before.keys()
    for (name, version), stage in after.items():
        back = found[name].rollback_to if name in found else None
        if back is None:
            assert stage == before[name, version]
        else:
            assert (stage == "Production") == (version == back)


def test_a_second_refresh_replaces_every_dataset(spark, data_root, scratch):
    root = os.path.join(data_root, "sf0.001")
    names = ("history", "forecast", "daily_change", "monthly_metrics", "timeline", "headline")
    counts = []
    for _ in range(2):
        pipelines.dashboard_refresh(spark, root, out=scratch)
        counts.append([spark.read.parquet(f"{scratch}/{n}").count() for n in names])
    assert counts[0] == counts[1] and all(counts[0])
    metrics = {r.metric for r in spark.read.parquet(f"{scratch}/monthly_metrics").select("metric").distinct().collect()}
    assert "avg_spread" in metrics
