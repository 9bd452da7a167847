"""Find benchmark items inside documents, edits included.

An item may occur with up to ``k`` edits (insertions, deletions, substitutions),
``k`` being a share of its length. Cut into ``k + 1`` pieces, it leaves at least
one piece untouched in every such occurrence (pigeonhole), so exact hits of the
pieces, found by one automaton in one pass over the text, miss nothing. Around
each hit, Myers' bit-parallel algorithm computes the edit distance of the whole item.

With edits, a short item would be found in unrelated text, so short ones must occur
as they are, and not inside a longer word.

Texts are compared in lower case with white space collapsed.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotecast.llm.common import fresh, stored, with_python


def plain(text: str | None) -> str:
    return " ".join((text or "").lower().split())


def best_distance(masks: dict[str, int], length: int, text: str) -> int:
    """Least edit distance between a pattern and any substring of ``text`` (Myers 1999).

    ``masks`` maps each character to its positions in the pattern, as bits. The
    columns of the distance matrix are held as differences in two bit vectors.
    """
    full, top = (1 << length) - 1, 1 << (length - 1)
    up, down, score = full, 0, length
    best = score
    for c in text:
        equal = masks.get(c, 0)
        diagonal = (((equal & up) + up) ^ up) | equal | down
        right = down | (full & ~(diagonal | up))
        left = diagonal & up
        if right & top:
            score += 1
        elif left & top:
            score -= 1
            best = min(best, score)
        right = (right << 1) & full
        up = ((left << 1) & full) | (full & ~(diagonal | right))
        down = right & diagonal
    return best


def inside_word(text: str, i: int) -> bool:
    """Whether the characters on both sides of place ``i`` belong to one word."""
    return 0 < i < len(text) and text[i - 1].isalnum() and text[i].isalnum()


class Items:
    """A block of benchmark items, ready to be searched for; those under ``min_chars`` characters without edits."""

    def __init__(self, items: list[tuple[int, str]], error_share: float, min_chars: int):
        self.min_chars = min_chars
        pieces: dict[str, list[tuple[int, int]]] = {}
        self.items = []
        for n, (item_id, text) in enumerate(items):
            errors = int(len(text) * error_share) if len(text) >= min_chars else 0
            masks: dict[str, int] = {}
            for i, c in enumerate(text):
                masks[c] = masks.get(c, 0) | 1 << i
            self.items.append((item_id, len(text), errors, masks))
            cuts = [len(text) * i // (errors + 1) for i in range(errors + 2)]
            for a, b in zip(cuts, cuts[1:]):
                pieces.setdefault(text[a:b], []).append((n, b))
        self.automaton = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.automaton.add_word(piece, places)
        self.automaton.make_automaton()

    def matches(self, text: str) -> list[tuple[int, int]]:
        """(item_id, distance) of every item within its errors somewhere in ``text``."""
        starts: dict[int, list[int]] = {}
        short = set()
        for end, places in self.automaton.iter(text):
            for n, piece_end in places:
                start = end + 1 - piece_end
                if self.items[n][1] >= self.min_chars:
                    starts.setdefault(n, []).append(start)
                elif n not in short and not inside_word(text, start) and not inside_word(text, end + 1):
                    short.add(n)
        found = [(self.items[n][0], 0) for n in sorted(short)]
        for n, places in starts.items():
            item_id, length, errors, masks = self.items[n]
            best, done = errors + 1, -1
            places.sort()
            i = 0
            while i < len(places) and best:
                low = high = places[i]
                while i < len(places) and places[i] <= high + length:  # hits close together share a window
                    high = places[i]
                    i += 1
                low = max(low - errors, 0)
                best = min(best, best_distance(masks, length, text[low : high + length + errors]))
            if best <= errors:
                found.append((item_id, best))
        return found


def _blocks(items: DataFrame, most: int) -> Iterator[list[tuple[int, str]]]:
    """The benchmark in blocks of about ``most`` characters; one block at a time is in memory."""
    block, size = [], 0
    for item_id, text in items.toLocalIterator():
        block.append((item_id, text))
        size += len(text)
        if size >= most:
            yield block
            block, size = [], 0
    if block:
        yield block


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, error_share: float = 0.08, min_chars: int = 40,
                      block_chars: int = 2_000_000) -> DataFrame:
    """Occurrences of ``benchmark`` items (``item_id``, ``text``) in whole ``docs`` texts (``doc_id``, ``text``).

    One row per document row and item found: ``doc_id``, ``item_id`` and the
    least edit ``distance``. Items under ``min_chars`` characters match only as they
    are, between word boundaries. Items without a letter or digit are left out, null
    and empty ones with them; repeated items each match.
    Documents without a text match nothing, and a null doc_id is returned as it
    is. A benchmark over ``block_chars`` characters is searched block by block,
    each in its own pass over the documents.
    """
    with_python(docs.sparkSession)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).dropna()

    def search(block: list[tuple[int, str]]) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known = Items(block, error_share, min_chars)
            for batch in batches:
                out = [(d.as_py(), *m) for d, t in zip(*batch.columns) if t.is_valid
                       for m in known.matches(plain(t.as_py()))]
                columns = zip(*out) if out else ([], [], [])
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                                 ["doc_id", "item_id", "distance"])

        return rows.mapInArrow(run, "doc_id long, item_id long, distance long")

    found = None
    for block in _blocks(items, block_chars):
        block = [(i, p) for i, t in block if any(map(str.isalnum, p := plain(t)))]
        if block:
            found = search(block) if found is None else found.unionAll(search(block))
    if found is None:
        return rows.selectExpr("doc_id", "0L item_id", "0L distance").where("false")
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, error_share: float = 0.08) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item. Rows without a doc_id all stay: no match can name them."""
    found = stored(benchmark_matches(docs, benchmark, error_share).select("doc_id").dropna().distinct(), "contaminated")
    name = fresh(docs, "found_id")
    return docs.join(found.withColumnRenamed("doc_id", name), docs["doc_id"] == F.col(name), "left_anti")
