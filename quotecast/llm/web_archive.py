"""Write pages as WARC files, and read archives back record by record.

A page is an HTTP response with chunked transfer framing. Blocks over the segment
size are cut: the first record is followed by continuation records that name it
as their origin and count up, and the last one gives the total length. The reader
groups segments by origin, puts them in order, checks the total length and
decodes the framing. Segments may lie in any file, so no file or record has to
hold a whole large page.

A payload that several pages share is stored once; the others are revisit records.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotecast.llm.common import read_binary, stored, with_python, write_binary

END = b"\r\n\r\n"
CHUNK = 1 << 14
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def chunked(body: bytes, size: int = CHUNK) -> bytes:
    parts = [b"%x\r\n%b\r\n" % (len(p), p) for i in range(0, len(body), size) if (p := body[i : i + size])]
    return b"".join([*parts, b"0\r\n\r\n"])


def dechunked(data: bytes) -> bytes:
    """The body of a chunked HTTP message; chunk extensions and trailers are skipped. ValueError if it is cut off."""
    out, at = [], 0
    while True:
        line = data.index(b"\r\n", at)
        size = int(data[at:line].split(b";")[0], 16)
        if not size:
            return b"".join(out)
        at = line + 2 + size
        if data[at : at + 2] != b"\r\n":
            raise ValueError("chunk is cut off")
        out.append(data[line + 2 : at])
        at += 2


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(headers: dict[str, object], block: bytes) -> bytes:
    """A record without the two empty lines that end it."""
    lines = [f"{k}: {v}" for k, v in {**headers, "Content-Length": len(block)}.items() if v is not None]
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + block


def records(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, record_id: str, date: str,
            segment_bytes: int) -> Iterator[bytes]:
    """The WARC records of one page."""
    head = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    about = {"WARC-Date": date, "WARC-Target-URI": quote(url, safe="/:?&=#%+,;@!$'()*[]~") if url else None,
             "WARC-Payload-Digest": f"sha1:{digest(payload)}", "WARC-Page-ID": page_id}
    if refers_to is not None:
        # a revisit keeps the HTTP headers; the length is that of the payload it refers to
        block = f"{head}Content-Length: {len(payload)}\r\n\r\n".encode()
        yield _record({"WARC-Type": "revisit", "WARC-Record-ID": f"<{record_id}>", **about, "WARC-Profile": PROFILE,
                       "WARC-Refers-To-Page-ID": refers_to, "Content-Type": "application/http;msgtype=response"}, block)
        return
    block = f"{head}Transfer-Encoding: chunked\r\n\r\n".encode() + chunked(payload)
    cuts = range(0, len(block), segment_bytes)
    for n, at in enumerate(cuts, 1):
        own = {"WARC-Type": "response", "WARC-Record-ID": f"<{record_id}>", **about,
               "Content-Type": "application/http;msgtype=response"}
        if n > 1:
            own = {"WARC-Type": "continuation", "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{record_id}{n}').urn}>",
                   "WARC-Date": date, "WARC-Segment-Origin-ID": f"<{record_id}>"}
        if len(cuts) > 1:
            own["WARC-Segment-Number"] = n
            own["WARC-Segment-Total-Length"] = len(block) if n == len(cuts) else None
        yield _record(own, block[at : at + segment_bytes])


def write_archive(pages: DataFrame, path: str, date: str, min_revisit_bytes: int = 0, segment_bytes: int = 1 << 16,
                  per_file: int = 2000) -> None:
    """Write a record per row of ``pages`` (``page_id``, ``url``, ``html``) as WARC files under ``path``.

    Of equal payloads of at least ``min_revisit_bytes``, the one with the largest
    page_id is stored and the others revisit it; rows that repeat that page_id are
    stored as well, and so are rows without a page_id that share their payload with no
    other. Null html is an empty payload; a null url is left out.
    """
    spark = pages.sparkSession
    with_python(spark)
    html = F.coalesce(pages["html"].cast("binary"), F.lit(b""))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        html.alias("html"), F.sha1(html).alias("sha1"))
    shared = (rows.where(F.octet_length("html") >= min_revisit_bytes).groupBy("sha1")
              .agg(F.max("page_id").alias("kept"), F.count("*").alias("n")).where("n > 1").drop("n"))
    shared = stored(shared, "shared-payloads")  # its size then decides how it is joined

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, n = TaskContext.get().partitionId(), 0
        for batch in batches:
            out, size = [], 0
            for page in zip(*batch.columns):
                page_id, url, payload, kept = (x.as_py() for x in page)
                n += 1
                name = uuid.uuid5(uuid.NAMESPACE_OID, f"{task}-{n}-{page_id}").urn
                refers_to = kept if kept != page_id else None
                out += records(page_id, url, payload, refers_to, name, date, segment_bytes)
                size += len(payload)
                if size > 8 << 20:
                    yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["record"])
                    out, size = [], 0
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["record"])

    joined = rows.join(shared, "sha1", "left").select("page_id", "url", "html", "kept")
    write_binary(joined.mapInArrow(run, "record binary"), "record", path, END, per_file)


def parse(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of each record in an archive file."""
    at = 0
    while at < len(data):
        stop = data.index(END, at)
        lines = data[at:stop].decode().split("\r\n")
        headers = {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in lines[1:])}
        at = stop + 4 + int(headers["content-length"])
        yield headers, data[stop + 4 : at]
        at += 4


def _page(headers: dict[str, str], block: bytes) -> dict:
    """What a whole record says about its page; its payload is None where it doesn't hold one or is damaged."""
    number = lambda k: int(headers[k]) if k in headers else None
    head, _, body = block.partition(END)
    http = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in head.decode("latin-1").split("\r\n"))}
    out = {"page_id": number("warc-page-id"), "url": headers.get("warc-target-uri"), "record_type": headers["warc-type"],
           "refers_to": number("warc-refers-to-page-id")}
    told = headers.get("warc-payload-digest", "").removeprefix("sha1:")
    if out["record_type"] == "revisit":
        return out | {"payload_bytes": int(http["content-length"]), "payload_digest": told}
    try:
        payload = dechunked(body) if http.get("transfer-encoding") == "chunked" else body
    except ValueError:
        return out
    found = digest(payload)
    return out | {"payload": payload, "payload_bytes": len(payload), "payload_digest": found} if found == told else out


PAGE = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string"


def read_archive(spark: SparkSession, path: str, payloads: bool = False) -> DataFrame:
    """One row per page of the archives under ``path``, with its ``payload`` if asked for.

    A response whose segments are missing or don't add up to their total length,
    or whose payload doesn't match its digest, has null ``payload_bytes``.
    """
    with_python(spark)
    page = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                      ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                      ("payload", pa.binary())])
    segment = pa.schema([*page, ("origin", pa.string()), ("number", pa.int32()), ("total", pa.int64()),
                         ("headers", pa.map_(pa.string(), pa.string())), ("block", pa.binary())])
    shape = f"{PAGE}, payload binary"

    def whole(headers: dict[str, str], block: bytes) -> dict:
        row = _page(headers, block)
        return row if payloads else row | {"payload": None}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column(0):
                out = []
                for headers, block in parse(data.as_buffer().to_pybytes()):
                    if "warc-segment-number" not in headers:
                        out.append(whole(headers, block))
                        continue
                    out.append({"origin": headers.get("warc-segment-origin-id", headers["warc-record-id"]),
                                "number": int(headers["warc-segment-number"]), "block": block,
                                "total": int(headers.get("warc-segment-total-length", -1)),
                                "headers": list(headers.items()) if "warc-page-id" in headers or
                                headers["warc-type"] != "continuation" else None})
                yield pa.RecordBatch.from_pylist(out, segment)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for segments in batch.column(0):
                parts = segments.as_py()  # in order of number
                first, block = parts[0], b"".join(p["block"] for p in parts)
                if first["headers"] is None:
                    continue  # the record that names the page is lost
                full = [p["number"] for p in parts] == [*range(1, len(parts) + 1)] and parts[-1]["total"] == len(block)
                out.append(whole(dict(first["headers"]), block if full else b""))
            yield pa.RecordBatch.from_pylist(out, page)

    found = read_binary(spark, path).mapInArrow(
        run, f"{shape}, origin string, number int, total long, headers map<string,string>, block binary")
    found = stored(found, "archive-records")
    parts = found.where("origin is not null").groupBy("origin").agg(
        F.array_sort(F.collect_list(F.struct("number", "total", "block", "headers")),
                     lambda a, b: a["number"] - b["number"]).alias("segments"))
    pages = found.where("origin is null").select(*[f.name for f in page])
    pages = pages.unionAll(parts.select("segments").mapInArrow(join, shape))
    return pages if payloads else pages.drop("payload")
