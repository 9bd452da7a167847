"""Phrase statistics against plain counting."""

import random
import re
from collections import Counter, defaultdict

import pytest

from quotecast.llm import collocations


def plain(rows, min_count, within, top, longest):
    """Count every phrase of every piece, one by one."""
    f, n = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            found = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(found)
            for size in range(1, longest + 1):
                f[lang].update(tuple(found[i:i + size]) for i in range(len(found) - size + 1))
    out = []
    for lang, counts in f.items():
        candidates = {p: a for p, a in counts.items() if len(p) > 1 and a >= min_count}
        kept = []
        for p, a in candidates.items():
            score, k = min((2000000 * a // (counts[p[:k]] + counts[p[k:]]), k) for k in range(1, len(p)))
            inside = any(100 * b >= within * a and any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1))
                         for q, b in candidates.items() if len(q) > len(p))
            if not inside:
                kept.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, left, right, n[lang], -s)
                for i, (s, a, p, left, right) in enumerate(sorted(kept)[:top])]
    return sorted(out)


def made_up_rows():
    rng = random.Random(5)
    common = ["New York", "new york city hall", "a b a b a", "élan vital", "ÉLAN vital", "to be or not to be", "x\x00y z"]
    rows = []
    for i in range(300):
        parts = []
        for _ in range(rng.randrange(60)):
            parts.append(rng.choice(common) if rng.random() < 0.4 else f"w{int(rng.paretovariate(0.7)) % 500}")
            parts.append(rng.choice([" ", " ", " ", "\t ", ". ", ",", "\n", "\r\n", " - ", "!?"]))
        rows.append(("".join(parts), rng.choice(["en", "en", "de", None, "und"])))
    return rows + rows[:40] + [rows[0]] * 50 + [(None, "en"), ("", "fr"), (" .\n", None), ("word", "one"), ("no no " * 5000, "en")]


@pytest.mark.parametrize("bits", [26, 15])  # the small bitmap has many false hits
def test_equals_plain_counting(spark, bits):
    rows = made_up_rows()
    docs = spark.createDataFrame([(t, x, 1, "p") for t, x in rows], "text string, lang string, times int, phrase string")
    got = collocations.collocations(docs.repartition(7), min_count=8, top=60, bits=bits)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    want = plain(rows, 8, 80, 60, 4)
    assert sorted(map(tuple, got.collect())) == want
    assert len({w[0] for w in want}) == 3 and len(want) > 100


def test_pairs_only(spark):
    rows = made_up_rows()
    got = collocations.collocations(spark.createDataFrame(rows, "text string, lang string"), min_count=8, top=60, longest=2)
    assert sorted(map(tuple, got.collect())) == plain(rows, 8, 80, 60, 2)


def test_chunks_hold_each_word_once_and_copies_agree():
    rng = random.Random(1)
    text = " ".join(f"w{rng.randrange(900)}" for _ in range(5000)).encode()
    chunks = [c.split(b" ") for c in collocations.parse(text, 3)]
    assert [w for c in chunks for w in c[:-3]] == text.split() and len(chunks) > 50
    moved = set(collocations.parse(b"other words before. " + text, 3))
    assert len(moved & {b" ".join(c) for c in chunks}) >= len(chunks) - 2


def test_empty_table(spark):
    assert collocations.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
