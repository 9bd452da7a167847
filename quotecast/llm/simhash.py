"""Near-duplicate groups by SimHash fingerprints within a few bits of each other.

The candidate search is an inverted index over byte positions with count
filtering. Two 64-bit fingerprints that differ in at most ``d`` bits differ in at
most ``d`` of their 8 bytes, and in at most ``d`` of their four parts of two bytes.
So each fingerprint is posted under every set of ``4 - d`` parts. Inside a posting
the equal bytes of each pair are tallied; pairs that share ``8 - d`` bytes or more
are compared bit by bit.

Pairing would be quadratic in a long posting, such as one of many fingerprints
around a common centre. Its members are posted again, under every set of ``8 - d``
single bytes. There all pairs reach the tally, the number of members is bounded
by the ``8 * d`` bits left free, and links are found by looking up each
fingerprint's neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotecast.llm.common import fresh, stored, with_python

SEED = 42


def fingerprint(text: bytes | None, shingle: int = 3) -> int:
    """SimHash of a UTF-8 text: bit set where over half of its shingles' XXH64 hashes have it.

    A-Z are lower-cased; words are split at ASCII white space. A text with fewer
    words than a shingle is one shingle; one without words (or null) gives 0.
    """
    words = text.lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle:
        return xxhash.xxh64_intdigest(joined, SEED)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a : b - 1], SEED) for a, b in zip(starts, ends[shingle - 1 :])),
                         dtype=">u8", count=len(words) - shingle + 1)
    counts = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[i : i + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1)
        counts += bits.sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id`` and the fingerprint ``fp`` (as a signed long) of every row's whole ``text``."""
    with_python(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = np.fromiter((fingerprint(t.as_py(), shingle) for t in batch.column(1)), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(fps.view(np.int64))], ["doc_id", "fp"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(run, "doc_id long, fp long")


def _low_masks(free_bits: int, max_bits: int) -> np.ndarray:
    """Every pattern of 1 to ``max_bits`` bits among ``free_bits``."""
    return np.array([sum(1 << i for i in c) for n in range(1, max_bits + 1) for c in combinations(range(free_bits), n)],
                    dtype=np.int64)


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest row index that each of ``n`` rows is connected to by the links (a, b)."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def posting_links(posting: np.ndarray, fp: np.ndarray, rest: np.ndarray, free_bits: int, max_bits: int) -> tuple:
    """Spanning links (fingerprint, smaller one of its cluster) inside each posting.

    Rows come sorted by posting. ``rest`` holds the bits that the posting leaves
    free, so members are within ``max_bits`` exactly when their ``rest`` are.
    """
    size = np.bincount(posting)
    keep = size[posting] > 1
    posting, fp, rest = posting[keep], fp[keep], rest[keep]
    if not len(fp):
        return fp, fp
    code = (posting.astype(np.int64) << free_bits) | rest
    order = np.argsort(code)
    code, fp = code[order], fp[order]
    left, right = [], []
    for mask in _low_masks(free_bits, max_bits):
        other = code ^ mask
        at = np.minimum(np.searchsorted(code, other), len(code) - 1)
        hit = np.flatnonzero((code[at] == other) & (code < other))
        left.append(hit)
        right.append(at[hit])
    root = _roots(len(code), np.concatenate(left), np.concatenate(right))
    moved = np.flatnonzero(root != np.arange(len(code)))
    return fp[moved], fp[root[moved]]


def tallied_links(posting: np.ndarray, fp: np.ndarray, max_bits: int) -> tuple:
    """Spanning links (fingerprint, one of its cluster) inside each posting, found by tallying equal bytes pair by pair.

    Rows come sorted by posting; row ``i`` is compared with ``i + 1``, then ``i + 2`` and so on, all postings at once.
    """
    left, right = [], []
    at = np.arange(len(fp))
    for ahead in range(1, len(fp)):
        at = at[: np.searchsorted(at, len(fp) - ahead)]
        at = at[posting[at] == posting[at + ahead]]
        if not len(at):
            break
        differ = (fp[at] ^ fp[at + ahead]).view(np.uint64)
        tally = (differ.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
        reached = np.flatnonzero(tally >= 8 - max_bits)
        hit = at[reached[np.bitwise_count(differ[reached]) <= max_bits]]
        left.append(hit)
        right.append(hit + ahead)
    if not left:
        return fp[:0], fp[:0]
    root = _roots(len(fp), np.concatenate(left), np.concatenate(right))
    moved = np.flatnonzero(root != np.arange(len(fp)))
    return fp[moved], fp[root[moved]]


def _free_parts(parts: int, max_bits: int) -> list[tuple[int, ...]]:
    """Every set of parts that a posting leaves free."""
    return list(combinations(range(parts), max_bits))


def _postings(prints: DataFrame, parts: int, max_bits: int) -> DataFrame:
    """``fp`` once for each set of free parts (``slot``), with the bits ``shared`` by its posting; sorted by posting."""
    bits = 64 // parts
    opened = [sum(((1 << bits) - 1) << (bits * p) for p in free) for free in _free_parts(parts, max_bits)]
    closed = np.array([2**64 - 1 - m for m in opened], dtype=np.uint64).view(np.int64).tolist()
    rows = prints.select("fp", F.posexplode(F.array(*[F.col("fp").bitwiseAND(F.lit(m)) for m in closed]))
                         .alias("slot", "shared"))
    return rows.repartition("slot", "shared").sortWithinPartitions("slot", "shared").select("slot", "shared", "fp")


def _whole(batches: Iterator[pa.RecordBatch], most: int | None = None) -> Iterator[tuple]:
    """``slot``, posting number and ``fp`` of whole postings; with ``most``, rows past ``most`` + 1 may come apart."""
    held = None

    def numbered(slot, shared, fp):
        return slot, np.cumsum(np.r_[False, (slot[1:] != slot[:-1]) | (shared[1:] != shared[:-1])]), fp

    for batch in batches:
        if not batch.num_rows:
            continue
        cols = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
        if held:
            cols = [np.concatenate(x) for x in zip(held, cols)]
        # the last posting may go on in the next batch
        other = np.flatnonzero((cols[0] != cols[0][-1]) | (cols[1] != cols[1][-1]))
        cut = int(other[-1]) + 1 if len(other) else 0
        if cut:
            yield numbered(*(c[:cut] for c in cols))
        held = [c[cut:] for c in cols]
        if most and len(held[0]) > 2 * most + 2:
            yield numbered(*(c[most + 1 :] for c in held))
            held = [c[: most + 1] for c in held]
    if held:
        yield numbered(*held)


def links(prints: DataFrame, max_bits: int = 2, most: int = 256) -> DataFrame:
    """Links ``a``, ``b`` that connect exactly the distinct ``fp`` within ``max_bits`` bits (directly or in steps).

    Postings of more than ``most`` fingerprints are split by further byte positions instead of paired.
    """
    with_python(prints.sparkSession)
    free = np.array(_free_parts(8, max_bits), dtype=np.int64)

    def batch_of(a: np.ndarray, b: np.ndarray | None) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(a), pa.nulls(len(a), pa.int64()) if b is None else pa.array(b)],
                                          ["a", "b"])

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, posting, fp in _whole(batches, most):
            long = np.bincount(posting)[posting] > most
            yield batch_of(fp[long], None)
            yield batch_of(*tallied_links(posting[~long], fp[~long], max_bits))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for slot, posting, fp in _whole(batches):
            rest = np.zeros(len(fp), dtype=np.int64)
            for k in range(max_bits):
                rest |= ((fp >> (8 * free[slot, k])) & 0xFF) << (8 * k)
            yield batch_of(*posting_links(posting, fp, rest, 8 * max_bits, max_bits))

    found = stored(_postings(prints, 4, max_bits).mapInArrow(tally, "a long, b long"), "tallied")
    crowded = found.where("b is null").select(F.col("a").alias("fp")).distinct()
    split = _postings(crowded, 8, max_bits).mapInArrow(look_up, "a long, b long")
    return found.where("b is not null").unionAll(split).distinct()


def components(edges: DataFrame, max_rounds: int = 60) -> DataFrame:
    """``node`` and the smallest node ``root`` it is connected to, for every node of ``edges`` (a, b).

    Alternates large-star and small-star steps; each hangs neighbours onto the
    smallest one it knows by a map-side combined minimum and a join, so a hub
    needs no task that holds all its links. Every round is a stored table.
    """

    def star(e: DataFrame, both: bool) -> DataFrame:
        # large star: from each node, the larger neighbours; small star: the node itself and the smaller ones
        e = e.unionAll(e.select(F.col("b").alias("a"), F.col("a").alias("b"))) if both else e
        low = e.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        hung = e.join(low, "a")
        if both:
            hung = hung.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        else:
            hung = hung.select(F.col("b").alias("a"), F.col("low").alias("b")).unionAll(
                low.select("a", F.col("low").alias("b")))
        return hung.where("a != b").distinct()

    def state(e: DataFrame) -> tuple:
        return tuple(e.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b")
                   .distinct(), "links")
    before = state(edges)
    for _ in range(max_rounds):
        if not before[0]:
            break
        edges = stored(star(star(edges, both=True), both=False), "stars")
        after = state(edges)
        if after == before:
            break
        before = after
    else:
        raise RuntimeError(f"components did not settle in {max_rounds} rounds")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``max_bits`` (1 to 3) differing bits.

    Reads ``doc_id`` and ``text``; other columns are ignored. Returns one row per
    input row: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``,
    the smallest doc_id reachable. Null and empty texts have fingerprint 0 and
    are linked like any other; rows without a doc_id never name a group (a group
    of such rows only has a null component_id); an empty table gives no rows.
    """
    prints = stored(fingerprints(docs, shingle), "fingerprints")
    distinct = prints.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    root = components(links(distinct.select("fp"), max_bits))
    named = distinct.join(root, F.col("fp") == F.col("node"), "left").select(
        "fp", "first_id", F.coalesce("root", "fp").alias("root"))
    group = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    by_print = named.join(group, "root").select("fp", "component_id")
    return prints.join(by_print, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """The documents left when each near-duplicate group keeps only its smallest doc_id.

    A doc_id on several rows keeps one of them. Rows without a doc_id can't stand
    for a group or be named as a copy; they all stay.
    """
    gone_id, row = fresh(docs, "gone_id"), fresh(docs, "row")
    groups = near_duplicates(docs, shingle, max_bits).where("doc_id is not null")
    ids = groups.groupBy(F.col("doc_id").alias(gone_id)).agg(F.max("component_id").alias("named"), F.count("*").alias("rows"))
    copy = F.col("named") != F.col(gone_id)
    # only the ids that lose a row are stored: while they are few, Spark sees a small table and leaves the texts in place
    ids = stored(ids.where(copy | (F.col("rows") > 1)), "ids")
    copies = ids.where(copy).select(gone_id)
    kept = docs.join(copies, docs["doc_id"] == copies[gone_id], "left_anti")
    repeated = ids.where("rows > 1").select(gone_id)
    if repeated.isEmpty():
        return kept
    same = kept["doc_id"] == repeated[gone_id]
    first = F.row_number().over(Window.partitionBy("doc_id").orderBy("doc_id"))
    once = kept.join(repeated, same, "left_semi").withColumn(row, first).where(F.col(row) == 1).select(docs.columns)
    return kept.join(repeated, same, "left_anti").unionAll(once)
