import datetime as dt
import glob
import os
import re
import xml.etree.ElementTree as ET

import pandas as pd
import pytest
from pyspark.sql import functions as F

from quotecast.plans import ingest
from quotecast.sources import feed_fetch, feed_xml, landing, tables
from tests.compare import diff_rows
from tests.conftest import raw_rows

PAYLOADS = "fetch_id bigint, provider string, load_date date, fetched_at timestamp, status int, payload binary"

# made-up feed documents for the test
GOOD = ('<?xml version="1.0" encoding="utf-8"?>\n<Quotes>'
        '<Record Date="09.01.2024" Code="1"><Buy>5900,25</Buy><Sell>5910,75</Sell></Record>'
        '<Record Date="09.01.2024" Code="2"><Buy>68,10</Buy><Sell>68,40</Sell></Record></Quotes>')
CP1251 = ('<?xml version="1.0" encoding="windows-1251"?>\n<Quotes name="Котировки">'
          '<Record Date="09.01.2024" Code="1"><Buy> 5900,25 </Buy><Sell>5910,75</Sell></Record></Quotes>')


def fetches(spark, rows):
    full = [(i, p, dt.date.fromisoformat(ld), dt.datetime.fromisoformat(fa), st, body)
            for i, p, ld, fa, st, body in rows]
    return spark.createDataFrame(full, PAYLOADS)


def test_documents_to_rows_and_rejects(spark):
    df = fetches(spark, [
        (1, "p", "2024-01-09", "2024-01-09 05:00:00", 200, GOOD.encode()),
        (2, "q", "2024-01-09", "2024-01-09 05:00:00", 200, CP1251.encode("cp1251")),
        (3, "r", "2024-01-09", "2024-01-09 05:00:00", 200, b'<?xml version="1.0"?><Quotes></Quotes>'),
        (4, "s", "2024-01-09", "2024-01-09 05:00:00", 404, None),
        (5, "t", "2024-01-09", "2024-01-09 05:00:00", 200, GOOD.encode()[:120]),
        (6, "u", "2024-01-09", "2024-01-09 05:00:00", 200, GOOD.replace("5900,25", "n/a").encode()),
        (7, "v", "2024-01-09", "2024-01-09 05:00:00", 200, GOOD.replace("68,10", "n/a").encode()),
        (8, "w", "2024-01-09", "2024-01-09 05:00:00", 200, None),
        (9, "x", "2024-01-09", "2024-01-09 05:00:00", 200, GOOD.replace("09.01.2024", "09/01/2024").encode()),
    ])
    rows = sorted((r.fetch_id, r.series_id, str(r.date), r.buy_price, r.sell_price)
                  for r in feed_xml.parse_feed_payloads(df).collect())
    assert rows == [(1, "p.1", "2024-01-09", 5900.25, 5910.75), (2, "q.1", "2024-01-09", 5900.25, 5910.75),
                    (7, "v.1", "2024-01-09", 5900.25, 5910.75)]
    rejects = {r.fetch_id: r.reason for r in feed_xml.feed_rejects(df).collect()}
    assert rejects == {5: "malformed", 6: "bad_record", 8: "malformed", 9: "bad_record"}
    assert sorted(r.fetch_id for r in feed_xml.parse_feed_payloads(df, codes=["2"]).collect()) == [1, 6]


def test_names_count_exactly_and_documents_may_use_their_own_entities(spark):
    entity = '<!DOCTYPE Quotes [<!ENTITY price "5900,25">%s]>\n<Quotes>'
    bomb = '<!ENTITY a0 "1234567890">' + "".join(f'<!ENTITY a{i} "{f"&a{i - 1};" * 10}">' for i in range(1, 10))
    bodies = {1: GOOD.replace("Buy>", "buy>"), 2: GOOD.replace("Record", "record"), 3: GOOD.replace("Code=", "code="),
              4: GOOD.replace("5900,25", "&price;").replace("<Quotes>", entity % ""),
              5: GOOD.replace("5900,25", "&a9;").replace("<Quotes>", entity % bomb),
              6: GOOD.replace("5900,25", "&price;")}
    df = fetches(spark, [(i, f"p{i}", "2024-01-09", "2024-01-09 05:00:00", 200, x.encode()) for i, x in bodies.items()])
    assert [(r.series_id, r.buy_price) for r in feed_xml.parse_feed_payloads(df).collect()] == [("p4.1", 5900.25)]
    assert {r.fetch_id: r.reason for r in feed_xml.feed_rejects(df).collect()} == {
        1: "bad_record", 5: "malformed", 6: "malformed"}
    assert [r.series_id for r in landing.land_rows(df)[0].collect()] == ["p4.1"]


def test_repair_lands_what_documents_hold_and_the_landing_lacks(spark, scratch):
    record = '<Record Date="08.01.2024" Code="1"><Buy>1</Buy><Sell>2</Sell></Record>'
    twice = GOOD.replace("<Quotes>", f"<Quotes>{record}{record}")
    payloads = fetches(spark, [
        (1, "p", "2024-01-09", "2024-01-09 05:00:00", 200, twice.encode()),
        (2, "P", "2024-01-09", "2024-01-09 05:00:00", 200, GOOD.encode()),
        (3, "q", "2024-01-10", "2024-01-10 05:00:00", 200, GOOD.encode()),
        (4, "q", "2024-01-11", "2024-01-11 05:00:00", 200, GOOD.encode()),
        (5, "r", "2024-01-11", "2024-01-11 05:00:00", 200, b"<Quotes>"),
    ])
    raw = raw_rows(spark, [("p.1", "2024-02-01", "2024-01-09", None, None, "2024-02-01 05:00:00"),
                           ("p.1", "2024-01-09", "2023-01-08", 1.0, 2.0, "2024-01-09 05:00:00")])
    payloads.write.parquet(f"{scratch}/in/feed_payloads.parquet")
    raw.write.parquet(f"{scratch}/in/raw_quotes.parquet")
    out = f"{scratch}/landing"
    ingest.land_raw_quotes(spark, f"{scratch}/in", codes=["2"], out=scratch)  # an earlier landing in other folders
    first = sorted((r.series_id, str(r.load_date), str(r.date), r.buy_price)
                   for r in ingest.landing_repair(spark, f"{scratch}/in", out=out).collect())
    assert first == [("P.1", "2024-01-09", "2024-01-09", 5900.25), ("p.1", "2024-01-09", "2024-01-08", 1.0),
                     ("p.1", "2024-01-09", "2024-01-08", 1.0), ("q.1", "2024-01-10", "2024-01-09", 5900.25),
                     ("q.1", "2024-01-11", "2024-01-09", 5900.25)]
    files = set(glob.glob(f"{out}/*/*/*.parquet"))
    assert len(files) == 4
    assert ingest.landing_repair(spark, f"{scratch}/in", out=out).count() == 0
    assert set(glob.glob(f"{out}/*/*/*.parquet")) == files and ingest.read_landing(spark, out).count() == 5
    # the landing of another code is joined by this one's rows in the same folders
    assert ingest.landing_repair(spark, f"{scratch}/in", out=f"{scratch}/raw").count() == 5
    assert ingest.read_landing(spark, f"{scratch}/raw").count() == 9


def _strict_parse(pdf, code="1"):
    """Brute force: the standard library's strict XML parser, one document at a time."""
    rows, rejects = [], {}
    number = re.compile(r"-?[0-9]+(,[0-9]+)?")
    for r in pdf.itertuples():
        if r.status != 200:
            continue
        if r.payload is None:
            rejects[r.fetch_id] = "malformed"
            continue
        try:
            root = ET.fromstring(r.payload)
        except ET.ParseError:
            rejects[r.fetch_id] = "malformed"
            continue
        out, bad = [], False
        for rec in root.findall("Record"):
            if rec.get("Code") != code:
                continue
            day, buy, sell = rec.get("Date"), rec.find("Buy"), rec.find("Sell")
            texts = [(e.text or "").strip() for e in (buy, sell) if e is not None]
            if (day is None or len(texts) < 2 or not re.fullmatch(r"[0-9]{2}\.[0-9]{2}\.[0-9]{4}", day)
                    or not all(number.fullmatch(t) for t in texts)):
                bad = True
                break
            out.append((r.fetch_id, f"{r.provider}.{code}", str(r.load_date),
                        str(dt.datetime.strptime(day, "%d.%m.%Y").date()),
                        float(texts[0].replace(",", ".")), float(texts[1].replace(",", "."))))
        if bad:
            rejects[r.fetch_id] = "bad_record"
        else:
            rows += out
    return rows, rejects


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_parsing_matches_a_strict_parser_on_the_feed_table(spark, data_root, scale):
    root = os.path.join(data_root, scale)
    rows, rejects = _strict_parse(pd.read_parquet(os.path.join(root, "feed_payloads.parquet")))
    payloads = tables.read_table(spark, root, "feed_payloads")
    got = feed_xml.parse_feed_payloads(payloads).select(
        "fetch_id", "series_id", F.col("load_date").cast("string"), F.col("date").cast("string"),
        "buy_price", "sell_price").collect()
    assert diff_rows(got, rows) == []
    assert {r.fetch_id: r.reason for r in feed_xml.feed_rejects(payloads).collect()} == rejects


def test_landing_keeps_the_latest_good_fetch_and_reruns_replace_only_their_day(spark, scratch):
    df = fetches(spark, [
        (1, "p", "2024-01-09", "2024-01-09 05:00:00", 200, GOOD.encode()),
        (2, "p", "2024-01-09", "2024-01-09 09:00:00", 200, GOOD.replace("5900,25", "5901,00").encode()),
        (3, "p", "2024-01-09", "2024-01-09 11:00:00", 503, None),
        (4, "p", "2024-01-09", "2024-01-09 12:00:00", 200, b'<?xml version="1.0"?><Quotes></Quotes>'),
        (5, "q", "2024-01-10", "2024-01-10 05:00:00", 200, GOOD.encode()),
    ])
    root = f"{scratch}/raw"
    landing.land_raw_quotes(df, root, f"{scratch}/quarantine")
    got = {(r.series_id, str(r.load_date)): r.buy_price for r in ingest.read_landing(spark, root).collect()}
    assert got == {("p.1", "2024-01-09"): 5901.0, ("q.1", "2024-01-10"): 5900.25}
    assert glob.glob(f"{root}/load_date=2024-01-09/provider=p/*.gz.parquet")
    rerun = fetches(spark, [(6, "q", "2024-01-10", "2024-01-11 05:00:00", 200,
                             GOOD.replace("5900,25", "1,00").encode()),
                            (7, "p", "2024-01-09", "2024-01-12 05:00:00", 200, GOOD.encode()[:50])])
    landing.land_raw_quotes(rerun, root, f"{scratch}/quarantine")
    got = {(r.series_id, str(r.load_date)): r.buy_price for r in ingest.read_landing(spark, root).collect()}
    assert got == {("p.1", "2024-01-09"): 5901.0, ("q.1", "2024-01-10"): 1.0}


def test_backlog_lists_days_without_a_successful_fetch(spark):
    df = fetches(spark, [
        (1, "p", "2024-01-01", "2024-01-01 05:00:00", 200, None),
        (2, "p", "2024-01-02", "2024-01-02 05:00:00", 503, None),
        (3, "p", "2024-01-02", "2024-01-02 06:00:00", 404, None),
        (4, "q", "2024-01-03", "2024-01-03 05:00:00", 200, GOOD.encode()),
    ])
    catalog = spark.createDataFrame([("p.1", "p"), ("q.1", "q"), ("q.2", "q")], "series_id string, provider string")
    out = sorted((r.provider, str(r.load_date), r.attempts, r.last_status)
                 for r in feed_fetch.fetch_backlog(df, catalog).collect())
    assert out == [("p", "2024-01-02", 2, 404), ("p", "2024-01-03", 0, None), ("q", "2024-01-01", 0, None),
                   ("q", "2024-01-02", 0, None)]


class _Replies:
    """A stand-in feed: status 200 with a one-record document, or 404 on Sundays (made up for the test)."""

    def __call__(self, provider, day):
        if day.weekday() == 6:
            return 404, None
        doc = (f'<Quotes><Record Date="{day:%d.%m.%Y}" Code="1"><Buy>1,00</Buy><Sell>2,00</Sell></Record>'
               f'</Quotes>')
        return 200, doc.encode()


def test_backfill_fetches_every_requested_day_and_its_replies_parse(spark):
    providers = spark.createDataFrame([("p",), ("q",)], "provider string")
    requests = feed_fetch.provider_days(providers, "2024-01-01", "2024-01-14")
    fetched = feed_fetch.with_fetch_ids(feed_fetch.fetch_feeds(requests, _Replies(), parallelism=3))
    rows = fetched.collect()
    assert len(rows) == 28 and len({r.fetch_id for r in rows}) == 28
    assert sum(r.status == 404 for r in rows) == 4
    assert feed_xml.parse_feed_payloads(fetched).count() == 24


def test_landing_matches_a_brute_force_choice_of_fetches(spark, data_root):
    root = os.path.join(data_root, "odd")
    pdf = pd.read_parquet(os.path.join(root, "feed_payloads.parquet"))
    rows, rejects = _strict_parse(pdf)
    by_fetch = {}
    for r in rows:
        by_fetch.setdefault(r[0], []).append(r)
    best = {}
    for f in pdf.itertuples():
        if f.status != 200 or f.fetch_id in rejects or not by_fetch.get(f.fetch_id):
            continue
        key = (f.provider, str(f.load_date))
        order = (f.fetched_at, f.fetch_id)
        if key not in best or order > best[key][0]:
            best[key] = (order, f.fetch_id)
    expected = [(sid, ld, day, b, s) for _, fid in best.values() for (_, sid, ld, day, b, s) in by_fetch[fid]]
    landed, _ = landing.land_rows(tables.read_table(spark, root, "feed_payloads"))
    got = landed.select("series_id", F.col("load_date").cast("string"), F.col("date").cast("string"),
                        "buy_price", "sell_price").collect()
    assert diff_rows(got, expected) == []


def test_a_first_landing_starts_no_writer_per_provider_day_and_reads_back_whole(spark, scratch, monkeypatch):
    # made-up providers whose names need escaping in a folder name, or lack one
    names = ["p", "P", "a/b=c%", "п 1", "", None]
    df = fetches(spark, [(i, p, day, f"{day} 05:00:00", 200, GOOD.encode())
                         for i, (p, day) in enumerate((p, day) for p in names for day in ("2024-01-09", "2024-01-10"))])
    rows = landing.land_rows(df)[0]
    landing.write_landing(rows, f"{scratch}/again")
    landing.write_landing(rows, f"{scratch}/again")  # replaced by Spark's writer
    monkeypatch.setattr(tables, "replace_partitions", None)  # whose cost for each folder is many times that of its rows
    landing.land_raw_quotes(df, f"{scratch}/raw", f"{scratch}/quarantine")
    expected = [tuple(r) for r in rows.select("series_id", "load_date", "date", "buy_price", "sell_price").collect()]
    assert len(expected) == 10
    for path in (f"{scratch}/raw", f"{scratch}/again"):
        assert diff_rows(ingest.read_landing(spark, path).collect(), expected) == []
        stored = spark.read.parquet(path)
        assert {r.provider for r in stored.select("provider").collect()} == {"p", "P", "a/b=c%", "п 1", None}
    folders = [{os.path.relpath(f, f"{scratch}/{x}") for f in glob.glob(f"{scratch}/{x}/*/*")} for x in ("raw", "again")]
    assert folders[0] == folders[1]
