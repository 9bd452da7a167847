"""Mix sources to target weights by balanced sampling (the cube method).

A source's target is a multiple of its size. Each document is taken that many
times: the whole part for certain, the fraction as the chance of one copy more.
The cube method draws these extra copies so that each source's word and document
totals stay at their expected values: it moves the chances of a few documents at
a time along a direction that changes neither total, until one of them is 0 or 1.

This flight runs in blocks of bounded size. At most two chances per block stay
open; they meet in new blocks until a source has only one, where the last few
open documents are decided (landing) so that the source comes nearest its target.
"""

from __future__ import annotations

import itertools
import math
import random

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotecast.llm.common import WORD, fresh, stored, with_python

WEIGHTS = (5, 2, 1)
EPS = 1e-9
BLOCK = 4000


def words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text.cast("string"), F.lit(WORD)), F.lit(0)).cast("long")


def _numbered(sources: DataFrame) -> DataFrame:
    """``n``: each row's place in the order of ``source`` (by code point, null last), from 0."""
    by = F.col("source").asc_nulls_last()
    parts = stored(sources.repartitionByRange(by).withColumn("part", F.spark_partition_id()), "sources")
    # one row per partition
    before = parts.groupBy("part").count().select(
        "part", (F.sum("count").over(Window.orderBy("part")) - F.col("count")).alias("before"))
    place = F.row_number().over(Window.partitionBy("part").orderBy(by))
    return parts.join(before, "part").withColumn("n", F.col("before") + place - 1).drop("part", "before")


def targets(sources: DataFrame, share: float = 1.5, most: float = 2.0, weights: tuple = WEIGHTS) -> DataFrame:
    """Add ``target`` to ``sources`` (``source``, ``source_size``): ``share`` times all sizes, divided by weight.

    Sources in code point order (null last) weigh ``weights``, repeating. No
    target exceeds ``most`` times its source's size; what is above goes to the
    other sources by weight until none is above.
    """
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), (F.col("n") % len(weights)).cast("int"))
    table = stored(_numbered(sources).withColumn("weight", weight).withColumn("limit", F.col("source_size") * most),
                   "source-weights")
    total = (table.agg(F.sum("source_size")).first()[0] or 0) * share
    unit = 0.0  # words per unit of weight
    while True:
        full = F.col("weight") * unit >= F.col("limit")
        capped, free = table.agg(F.sum(F.when(full, F.col("limit"))), F.sum(F.when(~full, F.col("weight")))).first()
        new = (total - (capped or 0)) / free if free else math.inf
        if new <= unit * (1 + 1e-12) or not free:
            break
        unit = new
    shared = F.least(F.col("limit"), F.col("weight") * unit) if math.isfinite(new) else F.col("limit")
    return table.withColumn("target", shared).drop("weight", "limit", "n")


def _move(p: list[float], m: list[int], size: list[int], rng: random.Random) -> bool:
    """Move up to three chances so that documents and words stay balanced; False if no direction is left."""
    a, b = m, [x * s for x, s in zip(m, size)]
    if len(p) == 3:
        u = [a[1] * b[2] - a[2] * b[1], a[2] * b[0] - a[0] * b[2], a[0] * b[1] - a[1] * b[0]]
        if not any(u):  # equal sizes: one constraint is enough
            u = [a[1], -a[0], 0]
    elif len(p) == 2 and size[0] == size[1]:
        u = [a[1], -a[0]]
    else:
        return False
    up = min((1 - x) / v if v > 0 else -x / v for x, v in zip(p, u) if v)
    down = min(x / v if v > 0 else (x - 1) / v for x, v in zip(p, u) if v)
    step = up if rng.random() * (up + down) < down else -down
    for i, v in enumerate(u):
        x = p[i] + step * v
        p[i] = 0.0 if x < EPS else 1.0 if x > 1 - EPS else x
    return True


def flight(p: list[float], m: list[int], size: list[int], rng: random.Random) -> list[float]:
    """Chances after the flight: all 0 or 1 but for two at most. ``m`` rows of ``size`` words share a chance."""
    p, window = list(p), []
    for i in range(len(p)):
        if EPS <= p[i] <= 1 - EPS:
            window.append(i)
        while len(window) > 1:
            part = [p[j] for j in window]
            if not _move(part, [m[j] for j in window], [size[j] for j in window], rng):
                break
            for j, x in zip(window, part):
                p[j] = x
            window = [j for j in window if 0 < p[j] < 1]
    return [round(x) if x < EPS or x > 1 - EPS else x for x in p]


def landing(p: list[float], m: list[int], size: list[int], short: float) -> list[float]:
    """Decide the open chances so that the words taken come nearest ``short``, the words still wanted."""
    left = [i for i, x in enumerate(p) if 0 < x < 1]
    best = min(itertools.product((0.0, 1.0), repeat=len(left)),
               key=lambda c: (abs(sum(x * m[i] * size[i] for x, i in zip(c, left)) - short), c))
    p = list(p)
    for i, x in zip(left, best):
        p[i] = x
    return p


def _fly(rows: pa.Table) -> pa.Table:
    """Flight of one block, and its landing if it is the source's last."""
    ids, size, m, p = (rows[c].to_pylist() for c in ("doc_id", "size", "m", "p"))
    # large documents first, so that those left open are small
    order = sorted(range(len(p)), key=lambda i: (-size[i], ids[i] is None, ids[i] or 0))
    p, m, size = ([x[i] for i in order] for x in (p, m, size))
    wanted = sum(x * n * s for x, n, s in zip(p, m, size))
    p = flight(p, m, size, random.Random(rows["seed"][0].as_py()))
    if rows["last"][0].as_py():
        p = landing(p, m, size, wanted - sum(n * s for x, n, s in zip(p, m, size) if x == 1))
    back = [0.0] * len(p)
    for i, x in zip(order, p):
        back[i] = float(x)
    return rows.set_column(rows.schema.get_field_index("p"), "p", pa.array(back, pa.float64()))


def mix(docs: DataFrame, source: str = "source", share: float = 1.5, most: float = 2.0,
        weights: tuple = WEIGHTS) -> DataFrame:
    """How often a mix of ``share`` times all words takes each document; reruns agree.

    One row per input row: ``doc_id``, ``source``, ``size`` (words, 0 for a null
    text), ``source_size``, ``target``, ``copies`` and ``taken`` (``size`` times
    ``copies``). A null source is a source of its own. Rows equal in doc_id,
    source and size share one decision. Other columns are ignored.
    """
    with_python(docs.sparkSession)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), docs[source].alias("source"),
                       words(docs["text"]).alias("size"))
    units = stored(rows.groupBy("doc_id", "source", "size").agg(F.count("*").alias("m")), "mix-units")
    sources = units.groupBy("source").agg(F.sum(F.col("size") * F.col("m")).alias("source_size"),
                                          F.count("*").alias("units"))
    wanted = stored(targets(sources, share, most, weights), "mix-targets").withColumnRenamed("source", "of")
    times = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    units = units.join(wanted, F.col("source").eqNullSafe(F.col("of"))).drop("of").withColumn(
        "whole", F.floor(times + EPS)).withColumn("p", F.greatest(times - F.col("whole"), F.lit(0.0)))

    decided = []
    open_units, level = units, 0
    largest = wanted.agg(F.max("units")).first()[0] or 0
    while True:
        last = largest <= BLOCK
        blocks = F.ceil(F.col("units") / BLOCK)
        block = F.pmod(F.xxhash64("doc_id", "size", F.lit(level)), F.greatest(blocks, F.lit(1)))
        group = open_units.withColumn("block", block).withColumn("last", F.lit(last)).withColumn(
            "seed", F.xxhash64("source", "block", F.lit(level)))
        flown = group.groupBy("source", "block").applyInArrow(_fly, group.schema).drop("block", "last", "seed")
        flown = stored(flown, "mix-flight")
        decided.append(flown.where("p = 0 or p = 1"))
        if last:
            break
        # each block leaves two open at most
        open_units = flown.where("p > 0 and p < 1").withColumn("units", (2 * blocks).cast("long"))
        level, largest = level + 1, 2 * -(-largest // BLOCK)
    done = decided[0]
    for more in decided[1:]:
        done = done.unionAll(more)
    copies = (F.col("whole") + F.col("p")).cast("long")
    return done.withColumn("row", F.explode(F.sequence(F.lit(1), F.col("m")))).select(
        "doc_id", "source", "size", "source_size", "target", copies.alias("copies"),
        (F.col("size") * copies).alias("taken"))


def mixed_documents(docs: DataFrame, source: str = "source") -> DataFrame:
    """The rows of ``docs``, each as often as :func:`mix` takes it."""
    names = {k: fresh(docs, f"mix_{k}") for k in ("doc_id", "source", "size", "copies")}
    taken = mix(docs, source).where("copies > 0").select(*[F.col(k).alias(v) for k, v in names.items()]).distinct()
    match = (docs["doc_id"].eqNullSafe(taken[names["doc_id"]]) & docs[source].eqNullSafe(taken[names["source"]])
             & (words(docs["text"]) == taken[names["size"]]))
    copy = fresh(docs, "mix_copy")
    # the decisions grow with the documents, so they are never broadcast
    return docs.join(taken.hint("merge"), match).withColumn(
        copy, F.explode(F.sequence(F.lit(1), F.col(names["copies"])))).select(docs.columns)
