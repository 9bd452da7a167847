"""Token files with directly addressable codes.

Every token id is cut into 8-bit chunks. Level 0 holds the low chunk of every id,
level 1 the next chunk of the ids that have one, and so on. A bitmap per level
says which ids continue on the next level, and a rank directory counts its set
bits before every 512-bit block, so the place of an id's next chunk is one lookup
and a short count away: any token is read without decoding its neighbours, while
small ids take one byte.

A file holds segments. Each has a header, a table of its documents, and the
levels. Segments are numbered by the task that wrote them and their order in it;
this order is the ascending order of doc_id.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotecast.llm.common import pieces, read_binary, stored, with_python, write_binary

HEADER = struct.Struct("<4sQIIQQB")  # magic, bytes in all, task, number in task, documents, tokens, levels
MAGIC = b"DAC1"
BLOCK = 64  # bytes of bitmap for each entry of the rank directory
_BITS = np.array([bin(i).count("1") for i in range(256)], dtype=np.uint8)


def _levels(ids: np.ndarray) -> list[bytes]:
    out = []
    while True:
        more = ids > 0xFF
        bitmap = np.packbits(more, bitorder="little")
        ones = np.add.reduceat(_BITS[bitmap], np.arange(0, len(bitmap), BLOCK), dtype=np.uint64) if len(bitmap) else []
        ranks = np.r_[0, np.cumsum(ones)[:-1]] if len(bitmap) else np.zeros(0)
        out.append(struct.pack("<Q", len(ids)) + ids.astype(np.uint8).tobytes() + bitmap.tobytes()
                   + ranks.astype("<u8").tobytes())
        if not more.any():
            return out
        ids = ids[more] >> 8


def pack(task: int, number: int, doc_ids: list[int | None], lengths: np.ndarray, ids: np.ndarray) -> bytes:
    """One segment: documents in order, their token counts, and all their ids (unsigned 32-bit)."""
    known = np.array([d is not None for d in doc_ids], dtype=np.uint8)
    names = np.array([d or 0 for d in doc_ids], dtype="<i8")
    levels = _levels(np.asarray(ids, dtype=np.uint32))
    body = known.tobytes() + names.tobytes() + np.asarray(lengths).astype("<u8").tobytes() + b"".join(levels)
    return HEADER.pack(MAGIC, HEADER.size + len(body), task, number, len(doc_ids), len(ids), len(levels)) + body


class Segment:
    """Reads one segment that starts at ``at`` in ``data``."""

    def __init__(self, data: bytes, at: int = 0):
        magic, self.size, self.task, self.number, docs, self.n_tokens, levels = HEADER.unpack_from(data, at)
        if magic != MAGIC:
            raise ValueError("not a token segment")
        p = at + HEADER.size
        known = np.frombuffer(data, np.uint8, docs, p)
        names = np.frombuffer(data, "<i8", docs, p + docs)
        self.doc_ids = [int(n) if k else None for k, n in zip(known, names)]
        self.lengths = np.frombuffer(data, "<u8", docs, p + 9 * docs).astype(np.int64)
        p += 17 * docs
        self.levels = []
        for _ in range(levels):
            (n,) = struct.unpack_from("<Q", data, p)
            width = (n + 7) // 8
            blocks = (width + BLOCK - 1) // BLOCK
            self.levels.append((np.frombuffer(data, np.uint8, n, p + 8), np.frombuffer(data, np.uint8, width, p + 8 + n),
                                np.frombuffer(data, "<u8", blocks, p + 8 + n + width)))
            p += 8 + n + width + 8 * blocks

    def token(self, i: int) -> int:
        """The id at position ``i`` of the segment, by one rank lookup for each further chunk."""
        if not 0 <= i < self.n_tokens:
            raise IndexError(i)
        value, shift = 0, 0
        for chunks, bitmap, ranks in self.levels:
            value |= int(chunks[i]) << shift
            byte, bit = divmod(i, 8)
            if not bitmap[byte] >> bit & 1:
                break
            block = byte // BLOCK
            i = int(ranks[block]) + int(_BITS[bitmap[block * BLOCK : byte]].sum()) + int(
                _BITS[bitmap[byte] & ((1 << bit) - 1)])
            shift += 8
        return value

    def tokens(self) -> np.ndarray:
        """All ids of the segment in order."""
        ids = None
        for chunks, bitmap, _ in reversed(self.levels):
            low = chunks.astype(np.uint32)
            if ids is not None:
                low[np.unpackbits(bitmap, count=len(chunks), bitorder="little").astype(bool)] |= ids << np.uint32(8)
            ids = low
        return ids


#: This Python worker's tokenizer, with the ids of words it met lately, in two generations.
_MEMO: dict[str, tuple] = {}
GENERATION = 250_000  # words and parts of words
# Words of ASCII marks, digits and Latin letters fall into groups that no token crosses. Words with an apostrophe
# (which may begin a group of its own) or a special token ("<|...|>") stay whole.
_PLAIN = re.compile(r"[!-&(-~À-ÖØ-öø-ÿ]+")
_GROUP = re.compile(r"[A-Za-zÀ-ÖØ-öø-ÿ]+|[0-9]|[!-/:-@\[-`{-~]+")


class WordEncoder:
    """Encodes texts word by word, each distinct word once, and new words group by group.

    Equal to encoding whole texts for tokenizers that drop white space and case and never let a
    token reach across a space, or from letters to digits or marks.
    """

    def __init__(self, tokenizer_file: str):
        if tokenizer_file not in _MEMO:
            # a task has one core; more threads would take those of its neighbours
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            from tokenizers import Tokenizer

            tokenizer = Tokenizer.from_file(tokenizer_file)
            suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
            last = np.zeros(1 + max(tokenizer.get_vocab().values()), bool)
            last[[i for token, i in tokenizer.get_vocab().items() if suffix and token.endswith(suffix)]] = True
            _MEMO.clear()
            _MEMO[tokenizer_file] = (tokenizer, last if suffix else None, [{}, {}])
        self.tokenizer, self.last, self.memo = _MEMO[tokenizer_file]

    def _learn(self, parts: list[str], known: dict[str, bytes], groups: bool) -> None:
        """Encode ``parts``. Those that are one group each go many to a text, if the tokenizer marks the last token of a group."""
        at_once = 500 if groups and self.last is not None else 1
        texts = [parts[i : i + at_once] for i in range(0, len(parts), at_once)]
        for some, got in zip(texts, self.tokenizer.encode_batch_fast([" ".join(t) for t in texts], add_special_tokens=False)):
            ids = np.array(got.ids, dtype=np.uint32)
            ends = [4 * len(ids)] if len(some) == 1 else (4 * np.flatnonzero(self.last[ids]) + 4).tolist()
            if len(ends) != len(some):
                raise ValueError("the tokenizer splits words in other places")
            data, start = ids.tobytes(), 0
            for part, end in zip(some, ends):
                known[part] = data[start:end]
                start = end

    def lookup(self, words: list[str]) -> list[bytes]:
        """Ids of each word as bytes. Words in use stay known; the others are forgotten after two generations."""
        recent, older = self.memo
        out = list(map(recent.get, words))
        new = [i for i, ids in enumerate(out) if ids is None]
        joined: list[tuple[int, list[str]]] = []
        groups: set[str] = set()
        whole = []
        for i in new:
            word = words[i]
            if word in older:
                recent[word] = older[word]
            elif word.isalpha() and word.isascii():
                groups.add(word)
            elif _PLAIN.fullmatch(word) and "<|" not in word:
                parts = _GROUP.findall(word)
                groups.update(parts)
                if len(parts) > 1:
                    joined.append((i, parts))
            else:
                whole.append(word)
        groups.difference_update(recent.keys())
        recent.update({part: older[part] for part in groups & older.keys()})
        self._learn(list(groups - older.keys()), recent, groups=True)
        self._learn(whole, recent, groups=False)
        for i, parts in joined:
            recent[words[i]] = b"".join([recent[p] for p in parts])
        for i in new:
            out[i] = recent[words[i]]
        if len(recent) > GENERATION:
            self.memo[:] = [{}, recent]
        return out

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token count of each text, and the ids of all texts one after another."""
        texts = pc.fill_null(texts, "")
        # special tokens only count in their own case
        texts = pc.if_else(pc.match_substring(texts, "<|"), texts, pc.ascii_lower(texts))
        words = pc.ascii_split_whitespace(texts)
        per_text = np.diff(words.offsets.to_numpy())
        coded = words.flatten().dictionary_encode()
        ids = self.lookup(coded.dictionary.to_pylist())
        size = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        flat = np.frombuffer(b"".join(ids), np.uint32)
        first = np.cumsum(size) - size
        index = coded.indices.to_numpy(zero_copy_only=False)
        n = size[index]
        ends = np.cumsum(n)
        at = np.repeat(first[index] - (ends - n), n) + np.arange(ends[-1] if len(ends) else 0)
        word_ends = np.r_[0, ends]
        text_ends = np.cumsum(per_text)
        return word_ends[text_ends] - word_ends[text_ends - per_text], flat[at]


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, segment_tokens: int = 1 << 21) -> None:
    """Encode every whole ``text`` and write the ids in ascending ``doc_id`` order as token files under ``path``.

    The tokenizer must drop white space (see :class:`WordEncoder`). ``end_id`` is
    appended to each document; null and empty texts hold it alone. Rows without a
    doc_id come first; rows that share one are all written, side by side. A
    segment closes once it has ``segment_tokens`` ids; documents are never split.
    """
    with_python(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task, number = WordEncoder(tokenizer_file), TaskContext.get().partitionId(), 0
        names: list[int | None] = []
        lengths: list[np.ndarray] = []
        ids: list[np.ndarray] = []
        held = 0

        def segment() -> pa.RecordBatch:
            data = pack(task, number, names, np.concatenate(lengths), np.concatenate(ids))
            return pa.RecordBatch.from_arrays([pa.array([data], pa.binary())], ["segment"])

        for batch in pieces(batches, "text", 4 << 20):
            n, flat = encoder.encode(batch.column("text"))
            flat = np.insert(flat, np.cumsum(n), end_id)
            names += batch.column("doc_id").to_pylist()
            lengths.append(n + 1)
            ids.append(flat)
            held += len(flat)
            if held >= segment_tokens:
                yield segment()
                number, names, lengths, ids, held = number + 1, [], [], [], 0
        if names:
            yield segment()

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    dealt = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    write_binary(dealt.mapInArrow(run, "segment binary"), "segment", path, end=b"\n", per_file=8)


def read_segments(data: bytes) -> Iterator[Segment]:
    """The segments of one token file."""
    at = 0
    while at < len(data):
        segment = Segment(data, at)
        yield segment
        at += segment.size + 1


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of the token files under ``path``.

    ``doc_id``; ``start``, the number of ids before it in all files; ``n_tokens``;
    ``ids_crc32`` of its ids as little-endian 32-bit integers; and where it lies:
    ``task``, ``segment`` and ``first``, its first position in the segment.
    """
    with_python(spark)
    schema = "doc_id long, n_tokens long, ids_crc32 long, task int, segment int, first long, before long"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column(0):
                for s in read_segments(data.as_buffer().to_pybytes()):
                    ids, ends = s.tokens().astype("<u4"), np.cumsum(s.lengths)
                    first, n = ends - s.lengths, len(ends)
                    crc = [zlib.crc32(ids[a:b]) for a, b in zip(first, ends)]
                    same = [np.full(n, v, np.int32) for v in (s.task, s.number)]
                    # the whole segment counts once, at its first document
                    total = np.r_[len(ids), np.zeros(n - 1, np.int64)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(s.doc_ids, pa.int64()), pa.array(s.lengths), pa.array(crc, pa.int64()),
                         *map(pa.array, same), pa.array(first), pa.array(total)],
                        ["doc_id", "n_tokens", "ids_crc32", "task", "segment", "first", "before"])

    docs = stored(read_binary(spark, path).mapInArrow(run, schema), "token-index")
    # Offsets in two steps: segments within a writing task, then tasks (one row each).
    segments = docs.where("first = 0").groupBy("task", "segment").agg(F.sum("before").alias("n"))
    in_task = Window.partitionBy("task").orderBy("segment")
    tasks = segments.groupBy("task").agg(F.sum("n").alias("n"))
    task_start = tasks.select("task", (F.sum("n").over(Window.orderBy("task")) - F.col("n")).alias("task_start"))
    starts = segments.withColumn("segment_start", F.sum("n").over(in_task) - F.col("n")).drop("n").join(
        task_start, "task")
    return docs.join(starts, ["task", "segment"]).select(
        "doc_id", (F.col("task_start") + F.col("segment_start") + F.col("first")).alias("start"), "n_tokens",
        "ids_crc32", "task", "segment", "first")
