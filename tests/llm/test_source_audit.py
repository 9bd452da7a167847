"""Distances between sources against plain arithmetic over every term."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from quotecast.llm import source_audit


def plain(rows, min_docs=10, top=10):
    groups, held = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)
        groups[lang or "", source or ""].update(found)
        held[lang or ""].update(set(found))
    out = []
    for lang in held:
        kept = [t for t, n in held[lang].items() if n >= min_docs]
        counts = {s: Counter({t: c[t] for t in kept}) for (x, s), c in groups.items() if x == lang}

        def weights(count):
            total = sum(count.values())
            return {t: 1 + 1000000000 * (count[t] + 2) // (total + 2 * len(kept)) for t in kept}

        p = {s: weights(c) for s, c in counts.items()}
        q = weights(sum(counts.values(), Counter()))
        for s in counts:
            pairs = [(-sum((p[s][t] - p[o][t]) ** 2 // (p[s][t] + p[o][t]) for t in kept), o.encode()) for o in counts if o != s]
            terms = [(-((p[s][t] - q[t]) ** 2 // (p[s][t] + q[t])), t.encode()) for t in kept if counts[s][t] and p[s][t] > q[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out += [(lang, s, part, o.decode(), -v, i + 1) for i, (v, o) in enumerate(found)]
    return sorted(out)


def made_up_rows(sources=9):
    rng = random.Random(3)
    words = [f"{a}{b}" for a in ("Ab", "cd", "é", "日本", "x") for b in "abcdefghijklmnopqrstuvwxyzÀß"]
    rows = []
    for i in range(700):
        s = rng.choice([0, 0, 0, *range(sources)])
        mine = words[s * 7 % 90:s * 7 % 90 + 40]
        text = rng.choice([" ", "-", "_7"]).join(rng.choices(mine, k=rng.randrange(30)))
        rows.append((text, rng.choice(["en", "en", "de", None]), f"site{s}" if s else None))
    return rows + [(None, "en", "silent"), ("only once", "fr", "a"), ("12 34", "fr", "b"), ("", "", ""), ("long " * 20000, "en", "site1")]


def test_equals_plain_arithmetic(spark):
    rows = made_up_rows() + made_up_rows()[:30]
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "text string, lang string, source string, count int, term int")
    got = source_audit.divergence(docs.repartition(5))
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, got.collect())) == plain(rows)


def test_more_sources_and_terms_than_a_tile_holds(spark):
    rng = np.random.default_rng(2)
    a, b = (np.where(rng.random((4, 4)) < 0.4, rng.integers(5, 99, (4, 4)), 0) for _ in range(2))
    rest = np.array([3, 4, 5, 6])
    sums, met = source_audit.compare_rows(a, b, rest, rest + 1)
    for i in range(4):
        for j in range(4):
            both = [(p or rest[i], q or rest[j] + 1) for p, q in zip(a[i], b[j]) if p or q]
            assert (sums[i, j], met[i, j]) == (sum((p - q) ** 2 // (p + q) for p, q in both), len(both))
    rows = made_up_rows(13)
    got = source_audit.divergence(spark.createDataFrame(rows, "text string, lang string, source string"), 4, side=4, stripe=16)
    assert sorted(map(tuple, got.collect())) == plain(rows, 4)


def test_no_rows_and_no_terms(spark):
    schema = "text string, lang string, source string"
    assert source_audit.divergence(spark.createDataFrame([], schema)).count() == 0
    got = source_audit.divergence(spark.createDataFrame([("a", "x", "one"), ("b", "x", "two")], schema)).collect()
    assert sorted(map(tuple, got)) == [("x", "one", "pair", "two", 0, 1), ("x", "two", "pair", "one", 0, 1)]
