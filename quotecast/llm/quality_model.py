"""Quality classifier learned from trusted positives and unlabelled text.

Non-negative positive-unlabelled learning: with the class prior ``p`` (the share
of good documents), the risk of a classifier is

    p * loss(positives as good) + max(0, loss(unlabelled as bad) - p * loss(positives as bad))

The bracket estimates the loss on the bad documents without having any. Where it
would fall below zero the model has begun to learn single documents by heart, and
the step is taken back.

A document is described by how kinds of characters follow each other (letters in
either case, digits, marks, spaces, line ends) and by how varied its words are,
so the model carries over to any language and vocabulary.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotecast.llm.common import with_python

KINDS = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", "\n\r", ".,;:", "!?", "'\"()-",
         "#*$%&@~^_=+\\/", "|<>[]{}"]
N_KINDS = len(KINDS) + 2  # also: bytes of non-ASCII characters, and other control characters
_KIND = np.full(256, len(KINDS), dtype=np.int64)
_KIND[:128] = len(KINDS) + 1
for _k, _chars in enumerate(KINDS):
    _KIND[list(_chars.encode())] = _k
N_FEATURES = N_KINDS * N_KINDS + 6


def features(text: bytes | None) -> np.ndarray:
    """Description of a whole UTF-8 text; null is described as empty."""
    text = text or b""
    out = np.zeros(N_FEATURES, dtype=np.float32)
    pairs = np.zeros(N_KINDS * N_KINDS)
    for i in range(0, len(text), 1 << 20):
        kind = _KIND[np.frombuffer(text[i : i + (1 << 20) + 1], np.uint8)]
        pairs += np.bincount(kind[:-1] * N_KINDS + kind[1:], minlength=len(pairs))
    out[: len(pairs)] = np.sqrt(pairs / max(pairs.sum(), 1))
    words = text.split()
    if words:
        lines = [x for x in text.split(b"\n") if x.strip()]
        n = len(words)
        distinct = len(set(words))
        same = sum(a == b for a, b in zip(words, words[1:]))
        # distinct words grow about with the square root of a text's length
        out[-6:] = (min(distinct / n**0.5, 30) / 10, same / n, len(set(lines)) / len(lines), np.log1p(n) / 10,
                    min(len(text) / n, 50) / 10, 1)
    return out


@dataclass
class Model:
    """Two-layer network over standardised features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]

    def logits(self, x: np.ndarray) -> np.ndarray:
        a, b, c, d = self.weights
        return np.tanh(((x - self.mean) / self.scale) @ a + b) @ c + d[0]

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x), -30, 30)))


def fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 400, width: int = 16,
        rate: float = 0.01, decay: float = 1e-3) -> Model:
    """Minimise the non-negative risk by Adam over the whole sample."""
    both = np.vstack([positive, unlabelled])
    mean, scale = both.mean(0), both.std(0) + 0.02
    x = (both - mean) / scale
    n_p, n_u = len(positive), len(unlabelled)
    rng = np.random.default_rng(0)
    w = [rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], width)), np.zeros(width), rng.normal(0, 0.1, width), np.zeros(1)]
    w = [v.astype(np.float32) for v in w]
    m, s = [np.zeros_like(v) for v in w], [np.zeros_like(v) for v in w]
    for t in range(1, steps + 1):
        hidden = np.tanh(x @ w[0] + w[1])
        z = np.clip(hidden @ w[2] + w[3], -30, 30)
        good = 1 / (1 + np.exp(-z))  # slope of the loss as bad; good - 1 is that of the loss as good
        as_bad = np.logaddexp(0, z)
        bad_risk = as_bad[n_p:].mean() - prior * as_bad[:n_p].mean()
        if bad_risk >= 0:
            dz = np.r_[prior * (good[:n_p] - 1 - good[:n_p]) / n_p, good[n_p:] / n_u]
        else:
            dz = -np.r_[-prior * good[:n_p] / n_p, good[n_p:] / n_u]
        dz = dz.astype(np.float32)
        dh = np.outer(dz, w[2]) * (1 - hidden**2)
        for i, g in enumerate([x.T @ dh, dh.sum(0), hidden.T @ dz, dz.sum(keepdims=True)]):
            g = g + decay * w[i]
            m[i] = 0.9 * m[i] + 0.1 * g
            s[i] = 0.999 * s[i] + 0.001 * g * g
            w[i] = w[i] - rate * (m[i] / (1 - 0.9**t)) / (np.sqrt(s[i] / (1 - 0.999**t)) + 1e-8)
    return Model(mean, scale, w)


def held_out(doc_id: Column, folds: int = 5) -> Column:
    """Documents whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == 0, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", sample: int = 15_000) -> Model | None:
    """Fit on ``sample`` trusted positives and ``sample`` unlabelled documents at most, the first by a hash of doc_id.

    The class prior is estimated as the share of positives among the labels that
    may be learned from. None if there are no positives to learn from.
    """
    known = labels.select(F.col("doc_id").alias("id"), F.col(label).alias("y")).where(~held_out(F.col("id"))).dropna()
    good, n = known.agg(F.sum("y"), F.count("*")).first()
    if not good:
        return None
    first = lambda ids: ids.orderBy(F.xxhash64("id"), "id").limit(sample)
    wanted = first(known.where("y = 1").select("id")).withColumn("positive", F.lit(True)).unionAll(
        first(docs.select(F.col("doc_id").alias("id")).where(~held_out(F.col("id")) & F.col("id").isNotNull()))
        .withColumn("positive", F.lit(False)))
    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    chosen = rows.join(F.broadcast(wanted), rows["doc_id"] == wanted["id"])  # 2 * sample ids at most

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [features(t.as_py()).tobytes() for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out, pa.binary())], ["positive", "x"])

    found = chosen.select("positive", "text").mapInArrow(run, "positive boolean, x binary").collect()
    x = {kind: [np.frombuffer(r.x, np.float32) for r in found if r.positive == kind] for kind in (True, False)}
    if not x[True] or not x[False]:
        return None
    # a fixed order, whatever order the tasks end in
    ordered = [np.array(sorted(x[kind], key=lambda v: zlib.crc32(v.tobytes()))) for kind in (True, False)]
    return fit(*ordered, prior=min(good / n, 0.99))


def score(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Quality of every whole ``text``; one row per input row.

    ``doc_id``; ``held_out``; ``score`` from 0 to 1; ``predicted``, 1 from
    ``threshold`` on. Null texts are scored as empty. Labels are matched by
    doc_id; without any positive label to learn from, every score is 0.5.
    """
    with_python(docs.sparkSession)
    model = train(docs, labels)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.array([features(t.as_py()) for t in batch.column(1)]).reshape(-1, N_FEATURES)
            s = model.score(x).astype(np.float64) if model else np.full(len(x), 0.5)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(s)], ["doc_id", "score"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(run, "doc_id long, score double").select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"))
