import os

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from quotecast import schemas
from quotecast.operators import catch_up, history
from quotecast.plans import ingest, streams
from quotecast.sources import landing, tables
from quotecast.streaming import feed_ingest, history_stream
from tests.compare import diff_rows


def _split_files(table: pa.Table, order: str, folder: str, parts: int) -> list[str]:
    """Write ``table`` as ``parts`` Parquet files in ``order``, returning their paths (arrival order).

    Arrow keeps NaN and null apart, so the staged files hold exactly the table's values.
    """
    os.makedirs(folder, exist_ok=True)
    table = table.take(pc.sort_indices(table, sort_keys=[(order, "ascending")]))
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        paths.append(path)
    return paths


def test_history_stream_resumes_from_its_checkpoint(spark, data_root, scratch):
    raw_pdf = pq.read_table(os.path.join(data_root, "odd", "raw_quotes.parquet"))
    staged = f"{scratch}/staged"
    files = _split_files(raw_pdf, "landed_at", staged, 4)
    source = f"{scratch}/source"
    os.makedirs(source)
    for f in files[:2]:
        os.rename(f, os.path.join(source, os.path.basename(f)))
    state, ckpt = f"{scratch}/state", f"{scratch}/ckpt"
    history_stream.history_stream_catch_up(spark, source, state, ckpt, compact_every=2, max_files_per_trigger=1)
    for f in files[2:]:
        os.rename(f, os.path.join(source, os.path.basename(f)))
    history_stream.history_stream_catch_up(spark, source, state, ckpt, compact_every=2, max_files_per_trigger=1)
    history_stream.history_stream_catch_up(spark, source, state, ckpt, compact_every=2)
    expected = history.history_build(tables.read_table(spark, os.path.join(data_root, "odd"), "raw_quotes"))
    assert diff_rows(history_stream.current_history(spark, state).collect(), expected.collect()) == []


def test_feed_stream_lands_what_the_daily_ingest_lands(spark, data_root, scratch):
    pdf = pq.read_table(os.path.join(data_root, "odd", "feed_payloads.parquet"))
    staged = f"{scratch}/staged"
    files = _split_files(pdf, "fetched_at", staged, 3)
    source = f"{scratch}/source"
    os.makedirs(source)
    out = f"{scratch}/out"
    args = (f"{out}/raw", f"{out}/quarantine", f"{out}/index", f"{out}/ckpt")
    os.rename(files[0], os.path.join(source, os.path.basename(files[0])))
    feed_ingest.stream_feed_ingest(spark, source, *args)
    for f in files[1:]:
        os.rename(f, os.path.join(source, os.path.basename(f)))
    feed_ingest.stream_feed_ingest(spark, source, *args, max_files_per_trigger=1)
    rows, _ = landing.land_rows(tables.read_table(spark, os.path.join(data_root, "odd"), "feed_payloads"))
    got = ingest.read_landing(spark, f"{out}/raw").collect()
    assert diff_rows(got, rows.drop("provider").collect()) == []


def test_catch_up_is_append_only_and_resumable(spark, data_root, scratch):
    raw = tables.read_table(spark, os.path.join(data_root, "odd"), "raw_quotes")
    early = raw.where(F.col("load_date") <= F.lit("2026-11-30").cast("date"))
    hist_path, progress = f"{scratch}/history", f"{scratch}/progress"
    tables.overwrite(history.history_build(early), hist_path)
    seeded = {(r.series_id, str(r.date)) for r in spark.read.parquet(hist_path).collect()}
    # a stop after the rows were appended but before the days were recorded
    tables.append(catch_up.new_history_rows(raw, None, spark.read.parquet(hist_path)), hist_path)
    first = catch_up.catch_up(spark, raw, hist_path, progress)
    again = catch_up.catch_up(spark, raw, hist_path, progress)
    expected = history.history_build(raw).collect()
    assert diff_rows(first.collect(), expected) == []
    assert diff_rows(again.collect(), expected) == []
    kept = {(r.series_id, str(r.date)) for r in again.collect()}
    assert seeded <= kept


def test_streamed_first_landing_starts_no_writer_per_provider_day(spark, data_root, scratch, monkeypatch):
    root = os.path.join(data_root, "odd")
    expected = landing.land_rows(tables.read_table(spark, root, "feed_payloads"))[0].select(*schemas.LANDED.names).collect()
    monkeypatch.setattr(tables, "replace_partitions", None)  # whose cost for each folder is many times that of its rows
    assert diff_rows(streams.stream_feed_ingest(spark, root, out=scratch).collect(), expected) == []
