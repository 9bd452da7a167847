"""Archives: exact round trips, segments, revisits and damage."""

import glob
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quotecast.llm import web_archive

DATE = "2026-01-01T00:00:00Z"


@given(st.binary(max_size=300), st.integers(1, 50))
@settings(max_examples=100, deadline=None)
def test_chunked_framing(body, size):
    framed = web_archive.chunked(body, size)
    assert web_archive.dechunked(framed) == body
    with pytest.raises(ValueError):
        web_archive.dechunked(framed[:-5] if not body else framed[: len(framed) // 2 - 1])


def test_extensions_and_trailers():
    assert web_archive.dechunked(b"3;name=x\r\nabc\r\n0\r\nTrailer: y\r\n\r\n") == b"abc"


ROWS = [(1, "http://a/\r\nX: y z", "<p>é</p>"), (2, None, "x" * 5000), (3, "http://c", "x" * 5000), (4, "http://d", None),
        (5, "http://e", ""), (6, "http://f", "WARC/1.1\r\n\r\n\r\n\r\nWARC/1.1" * 40), (None, "http://g", "no id"),
        (None, "http://h", "x" * 5000), (7, "http://i", "twice"), (7, "http://i", "twice"), (8, "http://ü", "0\r\n\r\n")]


@pytest.fixture()
def pages(spark):
    rows = [(*r, "x") for r in ROWS]
    return spark.createDataFrame(rows, "page_id long, url string, html string, sha1 string").repartition(3)


def test_round_trip_with_segments_in_any_file(spark, scratch, pages):
    path = os.path.join(scratch, "archive")
    web_archive.write_archive(pages, path, DATE, segment_bytes=100, per_file=7)
    assert len(glob.glob(f"{path}/part-*")) > 10
    got = web_archive.read_archive(spark, path, payloads=True).collect()
    kept = {"x" * 5000: 3, "": 5}
    want = []
    for page_id, _, html in ROWS:
        data = (html or "").encode()
        to = kept.get(html or "")
        revisit = to is not None and to != page_id
        want.append((page_id, len(data), web_archive.digest(data), "revisit" if revisit else "response",
                     to if revisit else None, None if revisit else data))
    assert sorted(((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to,
                    None if r.payload is None else bytes(r.payload)) for r in got), key=str) == sorted(want, key=str)


def test_small_payloads_are_all_stored(spark, scratch, pages):
    path = os.path.join(scratch, "archive")
    web_archive.write_archive(pages, path, DATE, min_revisit_bytes=10)
    got = web_archive.read_archive(spark, path)
    assert sorted((r.page_id or 0) for r in got.where("record_type = 'revisit'").collect()) == [0, 2]


def test_a_lost_segment_is_told(spark, scratch):
    page = spark.createDataFrame([(1, "http://a", "y" * 1000), (2, "http://b", "fine")], "page_id long, url string, html string")
    path = os.path.join(scratch, "archive")
    web_archive.write_archive(page.coalesce(1), path, DATE, segment_bytes=300, per_file=1)
    lost = [f for f in glob.glob(f"{path}/part-*") if b"Segment-Number: 2" in open(f, "rb").read()]
    left = spark.read.format("binaryFile").load(f"{path}/part-*").where(~F.col("path").contains(os.path.basename(lost[0])))
    cut = os.path.join(scratch, "cut")
    web_archive.write_binary(left.select(F.expr("substring(content, 1, length(content) - 4)").alias("c")), "c", cut,
                             web_archive.END, 10)
    assert {r.page_id: r.payload_bytes for r in web_archive.read_archive(spark, cut).collect()} == {1: None, 2: 4}


def test_empty_table(spark, scratch, pages):
    path = os.path.join(scratch, "archive")
    web_archive.write_archive(pages.where("false"), path, DATE)
    assert web_archive.read_archive(spark, path).count() == 0
