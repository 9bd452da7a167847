"""Secret scan: known credential shapes, and strings too random to be words.

Shapes (assigned passwords and keys, access key ids, long hexadecimal strings)
are found by pattern. Beside them, every long run of key characters, or what those
shapes leave of it, is a candidate: a window slides over it, and its Shannon entropy
is kept up to date from the counts of the character that enters and the one that
leaves. Where the entropy passes the limit of the candidate's character class, that
stretch is a secret unless it is on the allow list.

Everything is DataFrame functions: no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotecast.llm.quality_rules import let

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# A run too short to count is no match, and no longer match could start inside one: the least length can stand here.
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
KINDS = ("assign", "access", "hex", "entropy")

# A whole run of 20 or more key characters.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"
WINDOW = 20
# Bits per character that a window must reach, by the characters of its candidate. Long compound words reach 3.62,
# and paths and hyphenated titles without a digit seldom 4.
LIMITS = (("^[0-9]+$", 9.0), ("^[0-9a-fA-F]+$", 2.9), ("^[a-z]+$|^[A-Z]+$", 3.7), ("^[0-9a-z]+$|^[0-9A-Z]+$", 3.6),
          ("^[A-Za-z]*[+/_=-][A-Za-z+/_=-]*$", 4.0), ("", 3.8))
# Whole candidates that look random and are public by nature: UUIDs and subresource hashes.
PUBLIC = r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$|^sha(256|384|512)-"
# Random-looking stretches with these are placeholders and alphabets. Names of folders around a stretch say nothing about it.
PLACEHOLDER = r"(?i:example|placeholder|dummy|0123456789|abcdefghij)"
FOLDER = r"(?<![^/])(?:[A-Z]?[a-z_-]*|[A-Z_-]*)/|/(?:[A-Z]?[a-z_-]*|[A-Z_-]*)$"


SPAN = "struct<start:int,kind:int,end:int>"
BLOCK = 128


def _span(start: Column, kind: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), kind.alias("kind"), end.alias("end"))


def _running(items: Column, start: Column, step: Callable[[Column, Column], tuple[Column, Column]]) -> Column:
    """The spans that ``step(state, item)`` gives along with the next state, without nulls.

    An array grows by copying, so the items go in blocks, whose spans are put together at the end.
    """
    none = F.array().cast(f"array<{SPAN}>")

    def one(s: Column, x: Column) -> Column:
        state, span = step(s["state"], x)
        return F.struct(state.alias("state"), F.when(span.isNull(), s["spans"]).otherwise(F.concat(s["spans"], F.array(span))).alias("spans"))

    def block(s: Column, at: Column) -> Column:
        found = F.aggregate(F.slice(items, at, BLOCK), F.struct(s["state"].alias("state"), none.alias("spans")), one)
        return let(found, lambda f: F.struct(f["state"].alias("state"), F.concat(s["blocks"], F.array(f["spans"])).alias("blocks")))

    zero = F.struct(start.alias("state"), F.array().cast(f"array<array<{SPAN}>>").alias("blocks"))
    return F.aggregate(F.sequence(F.lit(1), F.greatest(F.size(items), F.lit(1)), F.lit(BLOCK)), zero, block, lambda s: F.flatten(s["blocks"]))


def _spans(text: Column, pattern: str, kind: int, min_value: int = 0) -> Column:
    """Array of (start, kind, end) of the leftmost non-overlapping matches, in code points.

    The texts between matches and the matches themselves alternate, so their
    lengths give the places. With ``min_value``, matches whose second group is shorter are dropped.
    """
    regex = F.lit(pattern)

    def lengths(parts: Column) -> Column:
        return F.transform(parts, F.length)

    found = F.arrays_zip(lengths(F.split(text, pattern, -1)).alias("gap"), lengths(F.regexp_extract_all(text, regex, 0)).alias("hit"),
                         lengths(F.regexp_extract_all(text, regex, 2 if min_value else 0)).alias("value"))

    def step(at: Column, x: Column) -> tuple[Column, Column]:
        begin = at + x["gap"]
        end = begin + F.coalesce(x["hit"], F.lit(0))
        return end, F.when(x["value"] >= min_value, _span(begin, F.lit(kind), end))

    none = F.array().cast(f"array<{SPAN}>")
    return F.when(text.rlike(pattern), let(found, lambda f: _running(f, F.lit(0), step))).otherwise(none)


def _hot(run: Column) -> Column:
    """(from, to) of the windows of ``run`` that reach its class's limit, as offsets; null when none does."""
    limit = F.lit(LIMITS[-1][1])
    for chars, bits in reversed(LIMITS[:-1]):
        limit = F.when(run.rlike(chars), F.lit(bits)).otherwise(limit)

    def weight(n: Column) -> Column:
        return F.when(n > 1, n * F.log2(F.greatest(n, F.lit(1)))).otherwise(F.lit(0.0))

    def count(window: Column, char: Column) -> Column:
        return F.length(window) - F.length(F.replace(window, char, F.lit("")))

    def scan(bits: Column) -> Column:
        def step(s: Column, new: Column) -> Column:
            i, old = s["i"] + 1, s["window"]
            full = i > WINDOW
            gone = F.substring(old, 1, 1)
            kept = F.when(full, F.substring(old, 2, WINDOW)).otherwise(old)
            leaves = F.when(full, let(count(old, gone), lambda n: weight(n) - weight(n - 1))).otherwise(F.lit(0.0))
            enters = let(count(kept, new), lambda n: weight(n + 1) - weight(n))

            def after(total: Column) -> Column:
                hot = (i >= WINDOW) & (F.log2(F.lit(WINDOW)) - total / WINDOW >= bits)
                return F.struct(i.alias("i"), F.concat(kept, new).alias("window"), total.alias("sum"),
                                F.when(hot, F.coalesce(s["from"], i - WINDOW)).otherwise(s["from"]).alias("from"),
                                F.when(hot, i).otherwise(s["to"]).alias("to"))
            return let(s["sum"] - leaves + enters, after)

        zero = F.struct(F.lit(0).alias("i"), F.lit("").alias("window"), F.lit(0.0).alias("sum"),
                        F.lit(None).cast("int").alias("from"), F.lit(None).cast("int").alias("to"))
        return F.aggregate(F.regexp_extract_all(run, F.lit("."), 0), zero, step)

    return let(limit, scan)


def _outside(candidates: Column, base: Column) -> Column:
    """The parts of ``candidates`` outside the ``base`` spans that can hold a window.

    One pass over both in order of their starts: ``at`` is the first place of the current candidate that
    nothing covers yet, ``end`` its end, and ``covered`` the farthest end of a base span.
    """
    last = F.array(_span(F.lit(2**31 - 1), F.lit(3), F.lit(2**31 - 1)))

    def step(s: Column, x: Column) -> tuple[Column, Column]:
        until = F.least(x["start"], s["end"])
        part = F.when(until - s["at"] >= WINDOW, _span(s["at"], F.lit(3), until))
        new = x["kind"] == 3
        covered = F.when(new, s["covered"]).otherwise(F.greatest(s["covered"], x["end"]))
        return F.struct(F.greatest(F.when(new, x["start"]).otherwise(s["at"]), covered).alias("at"),
                        F.when(new, x["end"]).otherwise(s["end"]).alias("end"), covered.alias("covered")), part

    zero = F.struct(F.lit(0).alias("at"), F.lit(0).alias("end"), F.lit(0).alias("covered"))
    return let(F.concat(F.sort_array(F.concat(candidates, base)), last), lambda both: _running(both, zero, step))


def _entropy_spans(text: Column, base: Column) -> Column:
    """Random-looking stretches of candidates, outside all ``base`` spans."""

    def of(c: Column) -> Column:
        def secret(run: Column, h: Column) -> Column:
            stretch = F.regexp_replace(F.substring(run, h["from"] + 1, h["to"] - h["from"]), FOLDER, "")
            return F.when(~stretch.rlike(PLACEHOLDER), F.struct(
                (c["start"] + h["from"]).alias("start"), F.lit(3).alias("kind"), (c["start"] + h["to"]).alias("end")))

        run = F.substring(text, c["start"] + 1, c["end"] - c["start"])
        return F.when(~run.rlike(PUBLIC), let(run, lambda r: let(_hot(r), lambda h: secret(r, h))))

    parts = _outside(_spans(text, CANDIDATE, 3), base)
    return F.filter(F.transform(parts, of), lambda s: s["start"].isNotNull())


def _written(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def scan(docs: DataFrame) -> DataFrame:
    """Secrets in every whole ``text``, one row per input row.

    ``doc_id``; ``n_assign``, ``n_access``, ``n_hex``; ``base_sha256`` over the
    list of these pattern spans; and ``spans``, the list of all spans, each as
    ``kind:start:end`` in code points. Null and empty texts have none; other columns are ignored.
    """
    text = F.coalesce(docs["text"].cast("string"), F.lit(""))

    def of(base: Column) -> Column:
        def number(kind: int) -> Column:
            return F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long")

        spans = F.when(text.rlike(CANDIDATE), F.sort_array(F.concat(base, _entropy_spans(text, base)))).otherwise(base)
        return F.struct(number(0).alias("n_assign"), number(1).alias("n_access"), number(2).alias("n_hex"),
                        F.sha2(_written(base), 256).alias("base_sha256"), _written(spans).alias("spans"))

    base = F.sort_array(F.concat(_spans(text, ASSIGN, 0, min_value=8), _spans(text, ACCESS, 1), _spans(text, HEX, 2)))
    return docs.select("doc_id", let(base, of).alias("s")).select("doc_id", "s.*")
