"""Phrases whose words occur together far more often than apart.

The texts are cut by prefix-free parsing: wherever the hash of a window of words hits a
trigger value, one chunk ends with that window and the next begins with it. Cuts depend on
the words alone, so copied passages give equal chunks, and the corpus becomes a dictionary
of distinct chunks with the number of times each was parsed. Phrases are counted inside
the distinct chunks, weighted by that number. Chunks overlap by one word less than the
longest phrase, and a phrase belongs to the chunk in which it begins before the overlap,
so each occurrence counts once.

Only phrases made of frequent parts can be frequent. Each pass over the dictionary drops
the others by a bitmap of the frequent parts found before. The bitmap has a fixed size: a
false hit costs a row, never a result.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotecast.llm.common import pieces, stored, with_python

END = b"."  # the word that stands for a boundary no phrase crosses; never part of a real word
_CLEAN = bytes.maketrans(b",;:!?\n\x0b\x0c\r", END * 9)

# Distinct phrases a task counts before it hands them to Spark's own aggregation.
HELD = 400_000


def words(text: bytes) -> list[bytes]:
    """The words of a text with A-Z lower-cased, and ``END`` for each of ``.,;:!?`` and the line breaks."""
    return text.lower().translate(_CLEAN).replace(END, b" . ").split()


def parse(text: bytes, overlap: int, spacing: int = 32) -> Iterator[bytes]:
    """Cut a text into overlapping chunks of about ``spacing`` words; the last one ends in ``overlap`` boundaries."""
    found = words(text)
    if not found:
        return
    found += [END] * overlap
    codes = np.fromiter(map(zlib.crc32, found), np.uint32, len(found))
    window = codes[:len(found) - overlap + 1].copy()
    for i in range(1, overlap):
        window = window * np.uint32(0x9E3779B1) + codes[i:len(found) - overlap + 1 + i]
    start = 0
    for i in np.flatnonzero((window >> np.uint32(7)) % np.uint32(spacing) == 0).tolist():
        if start < i < len(found) - overlap:
            yield b" ".join(found[start:i + overlap])
            start = i
    yield b" ".join(found[start:])


def dictionary(docs: DataFrame, longest: int) -> DataFrame:
    """The distinct chunks of each ``lang`` with the number of times each was parsed (``times``)."""
    def cut(batches):
        for batch in pieces(batches, "text", 2 << 20):
            langs, chunks = [], []
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").cast("binary").to_pylist()):
                found = list(parse(text, longest - 1))
                langs += [lang] * len(found)
                chunks += found
            yield pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(chunks, pa.binary())],
                                             ["lang", "chunk"])

    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(cut, "lang string, chunk binary").groupBy("lang", "chunk").agg(F.count("*").alias("times"))


# Finds phrases in a row of words, given the words' codes and whether a phrase may begin at each and include it.
Finder = Callable[[list[bytes], np.ndarray, np.ndarray, np.ndarray], Iterable[bytes]]


def _count(chunks: DataFrame, overlap: int, find: Finder) -> DataFrame:
    """``lang``, ``phrase`` and its weighted number ``f`` of all that ``find`` gives for the chunks."""
    def rows(counts):
        for (lang, times), found in counts.items():
            keys = list(found)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(keys), pa.string()), pa.array(keys, pa.binary()).cast("string"),
                 pa.array([n * times for n in found.values()], pa.int64())], ["lang", "phrase", "f"])

    def count(batches):
        counts = defaultdict(Counter)
        for batch in batches:
            alike = defaultdict(list)
            for lang, chunk, times in zip(*(c.to_pylist() for c in batch.columns)):
                alike[lang, times].append(chunk)
            for (lang, times), found in alike.items():
                # chunks that occur equally often are read as one row of words; no phrase leaves its chunk,
                # because none begins in the last words
                row = b" ".join(found).split(b" ")
                begins = np.ones(len(row), bool)
                ends = np.cumsum([c.count(b" ") + 1 for c in found])
                for i in range(1, overlap + 1):
                    begins[ends - i] = False
                codes = np.fromiter(map(zlib.crc32, row), np.int64, len(row)) ^ zlib.crc32(lang.encode())
                real = ~np.fromiter(map(END.__eq__, row), bool, len(row))
                counts[lang, times].update(find(row, codes, begins & real, real))
            if sum(map(len, counts.values())) > HELD:
                yield from rows(counts)
                counts.clear()
        yield from rows(counts)

    return (chunks.select("lang", "chunk", "times").mapInArrow(count, "lang string, phrase string, f long")
            .groupBy("lang", "phrase").agg(F.sum("f").alias("f")))


# A phrase's place in a bitmap: its words' codes, each times the next power of this, summed.
_STEP = 40503


def _bitmap(frequent: DataFrame, size: int, bits: int) -> np.ndarray:
    """A bitmap of 2**bits positions (8 MB for 26) with those of the frequent phrases of ``size`` words set."""
    parts, lang = F.split("phrase", " ", -1), F.crc32(F.col("lang").cast("binary"))
    place = F.lit(0).cast("long")
    for i in range(size):
        place = place * _STEP + F.crc32(parts[i].cast("binary")).bitwiseXOR(lang)
    place = place % (1 << bits)
    rows = frequent.groupBy((place / 32768).cast("int").alias("part")).agg(
        F.bitmap_construct_agg(place % 32768).alias("bits"))
    whole = np.zeros((1 << bits) // 8, np.uint8)
    for part, found in rows.toLocalIterator():
        whole[part * 4096:(part + 1) * 4096] = np.frombuffer(bytes(found), np.uint8)
    return whole


def _known(bitmap: np.ndarray, places: np.ndarray, bits: int) -> np.ndarray:
    places = places % (1 << bits)
    return (bitmap[places >> 3] >> (places & 7).astype(np.uint8) & 1).astype(bool)


def frequent_phrases(docs: DataFrame, min_count: int, longest: int = 4, bits: int = 26) -> tuple[DataFrame, DataFrame]:
    """Every phrase of 1 to ``longest`` words with ``f >= min_count`` per ``lang``, and each lang's words in all (``n``)."""
    spark = docs.sparkSession
    with_python(spark)
    overlap = longest - 1
    chunks = stored(dictionary(docs, longest), "chunks")

    def singles(row, codes, begins, real):
        return compress(row, begins.tolist())

    counted = stored(_count(chunks, overlap, singles), "words")
    totals = counted.groupBy("lang").agg(F.sum("f").alias("n"))
    levels = [counted.where(F.col("f") >= min_count)]
    frequent_words = spark.sparkContext.broadcast(_bitmap(levels[0], 1, bits))

    def pairs(row, codes, begins, real):
        known = real & _known(frequent_words.value, codes, bits)
        return (row[i] + b" " + row[i + 1] for i in np.flatnonzero((begins & known)[:-1] & known[1:]).tolist())

    levels.append(stored(_count(chunks, overlap, pairs).where(F.col("f") >= min_count), "pairs"))
    if longest > 2:
        frequent_pairs = spark.sparkContext.broadcast(_bitmap(levels[1], 2, bits))

        def longer(row, codes, begins, real):
            known = real[:-1] & real[1:] & _known(frequent_pairs.value, codes[:-1] * _STEP + codes[1:], bits)
            held = begins[:-1] & known
            for n in range(3, longest + 1):
                held = held[:-1] & known[n - 2:]
                yield from (b" ".join(row[i:i + n]) for i in np.flatnonzero(held).tolist())

        levels.append(stored(_count(chunks, overlap, longer).where(F.col("f") >= min_count), "phrases"))
    out = levels[0]
    for level in levels[1:]:
        out = out.unionByName(level)
    return out, totals


def _part(start: Column | int, length: Column) -> Column:
    return F.array_join(F.slice("words", start, length), " ")


def collocations(docs: DataFrame, min_count: int = 30, within: int = 80, top: int = 2000, longest: int = 4,
                 bits: int = 26) -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words of each ``lang`` by how firmly their words hold together.

    A phrase found ``a`` times is cut in two where ``2000000 * a // (l + r)`` is least, ``l`` and
    ``r`` being the numbers of the two parts (ties: the earliest cut); that least value is its
    ``score``. Phrases found less than ``min_count`` times are left out, and so is one of whose
    occurrences ``within`` percent or more lie in one longer phrase. Ranks follow score, number
    and phrase. ``n`` is the number of words of the language.

    Null texts are empty, a null ``lang`` is ``und``, repeated rows count each time, and
    other columns are ignored. An empty table gives no rows.
    """
    frequent, totals = frequent_phrases(docs, min_count, longest, bits)
    phrases = (frequent.withColumn("words", F.split("phrase", " ", -1)).withColumn("size", F.size("words"))
               .where("size > 1").withColumnRenamed("f", "a"))

    cuts = phrases.select("lang", "phrase", "a", "words", "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", _part(1, F.col("k")).alias("first"),
                       _part(F.col("k") + 1, F.col("size") - F.col("k")).alias("rest"))
    left = frequent.select("lang", F.col("phrase").alias("first"), F.col("f").alias("l"))
    right = frequent.select("lang", F.col("phrase").alias("rest"), F.col("f").alias("r"))
    score = F.expr("cast((cast(a as decimal(20, 0)) * 2000000) div (cast(l as decimal(20, 0)) + r) as long)")
    scored = (cuts.join(left, ["lang", "first"]).join(right, ["lang", "rest"])
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")))

    # every part of two words or more of each longer phrase
    spans = phrases.where("size > 2").select("lang", "a", "words", "size", F.explode(
        F.sequence(F.lit(2), F.col("size") - 1)).alias("length"))
    spans = spans.select("lang", "a", "words", "length", F.explode(
        F.sequence(F.lit(1), F.col("size") - F.col("length") + 1)).alias("start"))
    covered = (spans.groupBy("lang", _part(F.col("start"), F.col("length")).alias("phrase"))
               .agg(F.max("a").alias("longer")))
    left_over = scored.join(covered, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (F.col("longer").cast("decimal(20, 0)") * 100 < F.col("a").cast("decimal(20, 0)") * within))

    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = left_over.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(F.broadcast(totals), "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
