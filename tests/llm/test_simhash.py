"""Near-duplicate groups against a brute-force search over all pairs."""

import random
import re

import pytest
import xxhash

from quotecast.llm import simhash

DOCS = "doc_id long, text string"


def slow_fingerprint(text, k=3):
    text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    grams = [" ".join(words[i : i + k]) for i in range(len(words) - k + 1)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64(g.encode(), seed=42).intdigest() for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_groups(prints, bits=2):
    """{id: smallest id reachable} by comparing every pair."""
    root = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i, a in prints.items():
            for j, b in prints.items():
                if (a ^ b).bit_count() <= bits and root[i] != root[j]:
                    root[i] = root[j] = min(root[i], root[j])
                    changed = True
    return root


def test_fingerprint_equals_the_definition():
    rng = random.Random(1)
    texts = ["", " \t\n", "One", "Two words", "a b c", "É é x y Z\x0bq\x1fr", None, "x " * 500,
             *(" ".join(rng.choices(["the", "Of", "and", "Straße", "a-b"], k=n)) for n in (4, 30, 300))]
    for t in texts:
        assert simhash.fingerprint(t.encode() if t is not None else None) == slow_fingerprint(t)


def test_groups_equal_all_pairs(spark):
    rng = random.Random(2)
    vocab = ["w%d" % i for i in range(40)]
    rows, text = [], ""
    for i in range(220):
        if i % 5 == 0:
            text = " ".join(rng.choices(vocab, k=60))
        elif i % 5 < 4:  # near copies: one word changed, or none
            words = text.split()
            words[rng.randrange(60)] = rng.choice(vocab)
            text = " ".join(words)
        rows.append((1000 - i, text))
    rows += [(5, None), (7, ""), (2000, "  ")]
    got = simhash.near_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    prints = {i: slow_fingerprint(t) for i, t in rows}
    want = slow_groups(prints)
    assert {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in got} == {i: (prints[i], want[i]) for i in prints}
    assert len(got) == len(rows) and len(set(want.values())) < len(rows) - 20


@pytest.mark.parametrize(("max_bits", "most"), [(2, 256), (2, 4), (1, 8), (3, 16)])
def test_links_follow_chains_and_dense_clusters(spark, max_bits, most):
    rng = random.Random(3)
    centre = rng.getrandbits(64)
    prints = {centre ^ (1 << i) ^ (1 << j) for i in range(0, 64, 3) for j in range(0, 64, 5)}
    chain = [rng.getrandbits(64)]
    for _ in range(30):
        chain.append(chain[-1] ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)))
    prints |= {*chain, *(rng.getrandbits(64) for _ in range(200))}
    signed = {p - 2**64 if p >> 63 else p: p for p in prints}
    table = spark.createDataFrame([(s,) for s in signed], "fp long")
    got = {r.node: r.root for r in simhash.components(simhash.links(table, max_bits, most)).collect()}
    want = slow_groups(signed, max_bits)
    size = {}
    for s in signed:
        size.setdefault(want[s], set()).add(s)
    mine = {}
    for s in signed:
        mine.setdefault(got.get(s, s), set()).add(s)
    assert sorted(map(sorted, size.values())) == sorted(map(sorted, mine.values()))


def test_keep_one_keeps_every_group_once(spark):
    long = " ".join(f"word{i}" for i in range(50))
    rows = [(1, long, "x"), (2, long, "y"), (3, "something else entirely, quite short", "z"), (3, "repeated id", "z"),
            (None, long, "no id"), (4, None, None), (5, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept_id string")
    kept = simhash.keep_one(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 1, 3, 4]


def test_repeated_id_stays_when_one_of_its_texts_is_no_copy(spark):
    long = " ".join(f"word{i}" for i in range(50))
    docs = spark.createDataFrame([(1, long), (2, long), (2, "another text, met only here"), (3, long)], DOCS)
    assert sorted(r.doc_id for r in simhash.keep_one(docs).collect()) == [1, 2]


def test_very_long_text(spark):
    long = " ".join(f"w{i % 7919}" for i in range(400_000))
    docs = spark.createDataFrame([(1, long), (2, long + " end"), (3, "short")], DOCS)
    got = {r.doc_id: r.component_id for r in simhash.near_duplicates(docs).collect()}
    assert got == {1: 1, 2: 1, 3: 3}


def test_empty_table(spark):
    docs = spark.createDataFrame([], DOCS)
    assert simhash.near_duplicates(docs).count() == 0
    assert simhash.keep_one(docs).count() == 0
