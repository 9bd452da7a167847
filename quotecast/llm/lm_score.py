"""Score documents by masked pseudo-likelihood.

A small network predicts each word from the two words on either side of it. The
sum of the log-probabilities of a document's words, each given both sides, is its
pseudo-likelihood; per word, it tells running text from word salad.

Every word is counted over the whole corpus, in a table that grows with it. The most
frequent words are classes of their own, the next ones share classes with words about
as frequent, and all others are the class of rare words. The network gives the
probability of a class, the corpus counts that of the word within it. Frequent words
are looked up in memory; the counts of rare ones are joined to the documents.

Training is data-parallel: in each round every task continues from the same
weights on its share of the words of all its documents, and Spark averages the
weights. Over all rounds every word is a target once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotecast.llm.common import pieces, stored, with_python

CODES = 1 << 16
RARE = 0  # the code of every word that is not among the CODES - 1 most frequent
LONGEST = 64  # characters of a word that is kept as it is; longer ones go by their SHA-256
OWN, SHARED = 96, 32  # classes of one word, classes of many
CLASSES = OWN + SHARED
EDGE = CLASSES  # stands before and after a document
SIDE = 2
OFFSETS = [o for o in range(-SIDE, SIDE + 1) if o]
WIDTH = 16
STEP = 1024
SHAPES = {"context": (len(OFFSETS), CLASSES + 1, WIDTH), "hidden": (WIDTH,), "out": (WIDTH, CLASSES), "bias": (CLASSES,)}


def _split(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Lower-cased words of all texts in a row: where each text ends, each word's place in the names, and the names."""
    words = pc.ascii_split_whitespace(pc.utf8_lower(pc.fill_null(texts, "")))
    coded = words.flatten().dictionary_encode()
    names = [w if len(w) <= LONGEST else hashlib.sha256(w.encode()).hexdigest() for w in coded.dictionary.to_pylist()]
    index = coded.indices.to_numpy(zero_copy_only=False)
    ends = words.offsets.to_numpy()
    # splitting leaves empty strings at the ends of a text
    real = np.fromiter(map(bool, names), bool, len(names))[index]
    return np.r_[0, np.cumsum(real)][ends - ends[0]], index[real], pa.array(names, pa.string())


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` and ``n``: how often each word occurs in all texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            _, index, names = _split(batch.column("text"))
            n = np.bincount(index, minlength=len(names))
            found = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays([names.take(pa.array(found)), pa.array(n[found], pa.int64())], ["word", "n"])

    texts = docs.select(F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def frequent(counts: DataFrame, most: int = CODES - 1) -> tuple[list[str], np.ndarray, int]:
    """The ``most`` most frequent words at most, the counts of all codes, and the least count of a frequent word.

    Words that occur equally often are all frequent or all rare, so a rare word
    never has more than one in ``most`` of all words.
    """
    sizes = sorted(counts.groupBy("n").count().collect(), reverse=True)  # one row per different count
    taken, least = 0, (sizes[0][0] + 1 if sizes else 1)
    for n, words in sizes:
        if taken + words > most:
            break
        taken, least = taken + words, n
    head = sorted(counts.where(F.col("n") >= least).collect(), key=lambda r: (-r["n"], r["word"]))
    rare = sum(n * words for n, words in sizes if n < least)
    return [r["word"] for r in head], np.array([rare, *(r["n"] for r in head)], dtype=float), least


def encode(docs: DataFrame, head: list[str]) -> DataFrame:
    """Every text as codes: ``row`` (unique), ``doc_id``, ``words`` and ``rare``.

    ``words`` has a 16-bit integer per word: its place in ``head``, from 1, or
    ``RARE``. The words with that code are listed in ``rare``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pa.array(head, pa.string())
        for batch in pieces(batches, "text"):
            ends, index, names = _split(batch.column("text"))
            code = (pc.fill_null(pc.index_in(names, value_set=known), -1).to_numpy() + 1).astype(np.uint16)[index]
            rare = code == RARE
            words = [code[a:b].tobytes() for a, b in zip(ends, ends[1:])]
            lists = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(rare)][ends], pa.int32()),
                                             names.take(pa.array(index[rare])))
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("doc_id"), pa.array(words, pa.binary()),
                                              lists], ["row", "doc_id", "words", "rare"])

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
                       F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, "row long, doc_id long, words binary, rare array<string>")


@dataclass
class Vocabulary:
    """Class of each code, and its log-probability within the class."""

    of: np.ndarray
    within: np.ndarray


def vocabulary(counts: np.ndarray) -> Vocabulary:
    """Classes from the corpus counts of all codes; unseen ones count as half a word.

    Words that share a class are neighbours in frequency, and such classes have
    about equally many occurrences. ``RARE`` is the last class.
    """
    seen = np.maximum(counts, 0.5)
    order = 1 + np.argsort(-seen[1:], kind="stable")
    own, rest = order[:OWN], order[OWN:]
    of = np.full(len(seen), CLASSES - 1)
    of[own] = np.arange(len(own))
    before = np.cumsum(seen[rest]) - seen[rest]
    of[rest] = OWN + (before / seen[rest].sum() * (SHARED - 1)).astype(int)
    return Vocabulary(of.astype(np.int16), np.log(seen / np.bincount(of, seen)[of]))


def initial(seed: int = 0) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(seed)
    return {k: (rng.normal(0, 0.1, s) if len(s) > 1 else np.zeros(s)).astype(np.float32) for k, s in SHAPES.items()}


def lay_out(docs: list[bytes], of: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Classes of all documents in a row with edges between them, the places of the words, and their codes."""
    sizes = np.array([len(d) // 2 for d in docs], dtype=np.int64)
    codes = np.frombuffer(b"".join(docs), np.uint16)
    at = np.arange(len(codes)) + np.repeat(SIDE * np.arange(1, len(docs) + 1), sizes)
    row = np.full(len(codes) + SIDE * (len(docs) + 1), EDGE, dtype=np.int16)
    row[at] = of[codes]
    return row, at, codes


def forward(w: dict[str, np.ndarray], row: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hidden layer and class log-probabilities at the places ``at``, from the words around them."""
    hidden = np.tanh(sum((w["context"][k][row[at + o]] for k, o in enumerate(OFFSETS)), w["hidden"]))
    z = hidden @ w["out"] + w["bias"]
    z -= z.max(axis=1, keepdims=True)
    return hidden, z - np.log(np.exp(z).sum(axis=1, keepdims=True))


def gradients(w: dict[str, np.ndarray], row: np.ndarray, at: np.ndarray) -> dict[str, np.ndarray]:
    """Gradient of the mean negative log-probability of the classes at ``at``."""
    hidden, logp = forward(w, row, at)
    dz = np.exp(logp)
    dz[np.arange(len(at)), row[at]] -= 1
    dz /= len(at)
    dh = (dz @ w["out"].T) * (1 - hidden**2)
    context = np.zeros_like(w["context"])
    for k, o in enumerate(OFFSETS):
        held = np.zeros((CLASSES + 1, len(at)), dh.dtype)
        held[row[at + o], np.arange(len(at))] = 1
        context[k] = held @ dh
    return {"context": context, "hidden": dh.sum(0), "out": hidden.T @ dz, "bias": dz.sum(0)}


def learn(w: dict[str, np.ndarray], squares: dict[str, np.ndarray], row: np.ndarray, at: np.ndarray,
          rate: float) -> None:
    """Adagrad steps over the places ``at``, in place."""
    for i in range(0, len(at), STEP):
        for k, g in gradients(w, row, at[i : i + STEP]).items():
            squares[k] += g * g
            w[k] -= rate * g / np.sqrt(squares[k] + 1e-8)


def targets(docs: list[bytes], n: int, rounds: int) -> np.ndarray:
    """Whether each word of the documents is a target in round ``n``: dealt by its place in the document, once each."""
    return np.concatenate([np.arange(len(d) // 2) % rounds == n for d in docs])


def train(encoded: DataFrame, vocab: Vocabulary, rounds: int = 2, rate: float = 0.1) -> dict:
    """Weights after ``rounds`` passes over all documents, which share out the words as targets."""
    weights = initial()
    size = sum(v.size for v in weights.values())
    for n in range(rounds):

        def run(batches: Iterator[pa.RecordBatch], start: dict = weights, n: int = n) -> Iterator[pa.RecordBatch]:
            w, squares = {k: v.copy() for k, v in start.items()}, {k: np.full_like(v, 1e-3) for k, v in start.items()}
            seen = 0
            for batch in pieces(batches, "words", 1 << 21):
                docs = batch.column("words").to_pylist()
                row, at, codes = lay_out(docs, vocab.of)
                rng = np.random.default_rng([n, len(at), int(codes[:64].sum())])
                at = rng.permutation(at[targets(docs, n, rounds)])
                learn(w, squares, row, at, rate)
                seen += len(at)
            if seen:
                flat = np.concatenate([w[k].ravel() for k in SHAPES]).astype(np.float64)
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(size, dtype=np.int32)), pa.array(flat * seen),
                                                  pa.array(np.full(size, seen))], ["i", "value", "seen"])

        # exact sums do not depend on the order in which tasks end
        total = encoded.select("words").mapInArrow(run, "i int, value double, seen long").groupBy("i").agg(
            F.sum(F.col("value").cast("decimal(28,9)")).alias("value"), F.sum("seen").alias("seen"))
        rows = total.select("i", (F.col("value").cast("double") / F.col("seen")).alias("mean")).toPandas()
        if len(rows):
            flat = rows.sort_values("i")["mean"].to_numpy(np.float32)
            ends = np.cumsum([v.size for v in weights.values()])
            weights = {k: part.reshape(s) for (k, s), part in zip(SHAPES.items(), np.split(flat, ends[:-1]))}
    return weights


def log_likelihoods(w: dict[str, np.ndarray], vocab: Vocabulary, docs: list[bytes]) -> np.ndarray:
    """Summed log-probability of each document's words, each given its neighbours."""
    row, at, codes = lay_out(docs, vocab.of)
    each = vocab.within[codes]
    for i in range(0, len(at), STEP):
        part = at[i : i + STEP]
        each[i : i + STEP] += forward(w, row, part)[1][np.arange(len(part)), row[part]]
    ends = np.cumsum([0, *(len(d) // 2 for d in docs)])
    sums = np.r_[0.0, np.cumsum(each)]
    return sums[ends[1:]] - sums[ends[:-1]]


def score(docs: DataFrame) -> DataFrame:
    """Train on all of ``docs`` and score every whole ``text``; one row per input row.

    ``doc_id``; ``n_words``; ``log_likelihood``, the sum over its words; and
    ``score``, the mean per word (higher is more fluent), null for a text without
    words. Other columns are ignored.
    """
    with_python(docs.sparkSession)
    counts = stored(word_counts(docs), "lm-counts")
    head, numbers, least = frequent(counts)
    encoded = stored(encode(docs, head), "lm-words")
    vocab = vocabulary(numbers)
    weights = train(encoded, vocab)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "words", 1 << 21):
            words = batch.column("words").to_pylist()
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("doc_id"), pa.array([len(w) // 2 for w in words], pa.int64()),
                 pa.array(log_likelihoods(weights, vocab, words))], ["row", "doc_id", "n_words", "classes"])

    scored = encoded.select("row", "doc_id", "words").mapInArrow(
        run, "row long, doc_id long, n_words long, classes double")
    # log-probabilities within the class of rare words, in whole billionths: their sums do not depend on the order
    share = F.round(F.log(F.col("n") / float(max(numbers[RARE], 1))) * 1e9).cast("long")
    within = encoded.select("row", F.explode("rare").alias("word")).join(
        counts.where(F.col("n") < least).select("word", share.alias("share")), "word").groupBy("row").agg(
        F.sum("share").alias("within"))
    total = F.col("classes") + F.coalesce(F.col("within") / 1e9, F.lit(0.0))
    return scored.join(within, "row", "left").select("doc_id", "n_words", total.alias("log_likelihood")).withColumn(
        "score", F.when(F.col("n_words") > 0, F.col("log_likelihood") / F.col("n_words")))
