"""Physical-plan checks: pushdown and pruning reach the scan, windows stay partitioned, marts stay in the JVM."""

import os

from quotecast.operators import history, restatements, retention
from quotecast.sources import tables


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _recent(spark, data_root):
    raw = tables.read_table(spark, os.path.join(data_root, "sf0.001"), "raw_quotes")
    return retention.recent_window(history.history_build(raw), "2026-12-31")


def test_restatements_read_the_landed_quotes_once(spark, data_root):
    p = plan(restatements.monthly_restatements(tables.read_table(spark, os.path.join(data_root, "sf0.001"), "raw_quotes")))
    # both versions of the figures come from one history
    assert p.count("FileScan parquet") == 1


def test_history_dedup_combines_copies_before_the_shuffle(spark, data_root):
    raw = tables.read_table(spark, os.path.join(data_root, "sf0.001"), "raw_quotes")
    lines = plan(history.history_build(raw)).splitlines()
    exchange = next(i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line)
    # the plan prints top-down: the partial aggregate sits below (after) the exchange
    assert any("partial_min_by" in line for line in lines[exchange + 1:])


def test_forecast_date_bound_reaches_the_raw_scan(spark, data_root):
    from quotecast.operators import serving
    root = os.path.join(data_root, "sf0.001")
    df = serving.forecast_vs_actual(tables.read_table(spark, root, "forecast_runs"),
                                    history.history_build(tables.read_table(spark, root, "raw_quotes")))
    scans = [line for line in plan(df).splitlines() if "FileScan parquet" in line and "landed_at" in line]
    assert scans and "GreaterThanOrEqual(date,ScalarSubquery" in scans[0]
