import datetime as dt
import os
import tempfile

import pytest

from quotecast.session import build_session


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd; required, with no default."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("TEST_DATA_DIR must name the folder holding the sf0.001, sf0.01 and sf0.1 tables")
    return root


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", **{"spark.sql.shuffle.partitions": "8"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="quotecast-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


RAW_SCHEMA = ("series_id string, code string, load_date date, date date, buy_price double, sell_price double, "
              "landed_at timestamp")


def raw_rows(spark, rows):
    """Landed rows from ``(series_id, load_date, date, buy, sell, landed_at)`` tuples."""
    full = [(s, s.split(".")[-1], d(ld), d(day), b, sp, ts(la)) for s, ld, day, b, sp, la in rows]
    return spark.createDataFrame(full, RAW_SCHEMA)


def series(spark, prices, start="2024-01-01", sid="p.1", dates=None, sell_offset=1.0):
    """A history frame of one series: consecutive days from ``start`` unless ``dates`` are given."""
    if dates is None:
        base = d(start)
        dates = [base + dt.timedelta(days=i) for i in range(len(prices))]
    else:
        dates = [d(x) if isinstance(x, str) else x for x in dates]
    rows = [(sid, day, None if p is None else float(p), None if p is None else float(p) + sell_offset)
            for day, p in zip(dates, prices)]
    return spark.createDataFrame(rows, "series_id string, date date, buy_price double, sell_price double")
