"""Pseudo-likelihood: gradients, a word-by-word computation, and fluent text against shuffled text."""

import random

import numpy as np
import pytest

from quotecast.llm import lm_score


def small(seed=0, n=60):
    rng = np.random.default_rng(seed)
    w = {k: rng.normal(0, 0.3, s) for k, s in lm_score.SHAPES.items()}
    row = np.r_[[lm_score.EDGE] * 2, rng.integers(0, lm_score.CLASSES, n), [lm_score.EDGE] * 2]
    return w, row, np.arange(2, n + 2)


def test_gradients_equal_finite_differences():
    w, row, at = small()
    loss = lambda: -lm_score.forward(w, row, at)[1][np.arange(len(at)), row[at]].mean()
    grads, rng = lm_score.gradients(w, row, at), random.Random(1)
    for k, v in w.items():
        for _ in range(10):
            i = tuple(rng.randrange(n) for n in v.shape)
            if k == "context":
                i = (i[0], int(row[rng.randrange(len(row))]), i[2])
            v[i] += 1e-5
            up = loss()
            v[i] -= 2e-5
            down = loss()
            v[i] += 1e-5
            assert grads[k][i] == pytest.approx((up - down) / 2e-5, abs=1e-7)


def test_sums_equal_one_word_at_a_time():
    w, *_ = small(2)
    rng = np.random.default_rng(3)
    vocab = lm_score.vocabulary(rng.integers(0, 50, lm_score.CODES).astype(float))
    docs = [rng.integers(0, lm_score.CODES, n, dtype=np.uint16) for n in (5, 0, 1, 2000)]
    got = lm_score.log_likelihoods(w, vocab, [d.tobytes() for d in docs])
    for total, d in zip(got, docs):
        c, want = [lm_score.EDGE] * 2 + [int(vocab.of[b]) for b in d] + [lm_score.EDGE] * 2, 0.0
        for i, b in enumerate(d, 2):
            h = np.tanh(sum(w["context"][k][c[i + o]] for k, o in enumerate((-2, -1, 1, 2))) + w["hidden"])
            p = np.exp(h @ w["out"] + w["bias"])
            want += np.log(p[c[i]] / p.sum()) + vocab.within[b]
        assert total == pytest.approx(want)


def test_probabilities_of_all_words_add_up():
    w, row, at = small(4)
    vocab = lm_score.vocabulary(np.random.default_rng(5).integers(0, 9, lm_score.CODES).astype(float))
    classes = np.exp(lm_score.forward(w, row, at[:1])[1][0])
    assert (classes[vocab.of] * np.exp(vocab.within)).sum() == pytest.approx(1)


def test_every_word_is_a_target_once():
    docs = [bytes(2 * n) for n in (0, 1, 2, 7, 1000)]
    assert (sum(lm_score.targets(docs, n, 3).astype(int) for n in range(3)) == 1).all()


def test_fluent_text_scores_above_shuffled_text(spark):
    rng = random.Random(6)
    parts = [["the", "a"], ["small", "old", "red"], ["dog", "house", "tree"], ["sees", "hides"], ["us.", "them."]]
    fluent = lambda: [rng.choice(p) for _ in range(20) for p in parts]
    rows = [(i, " ".join(fluent()), "x") for i in range(400)]
    for i in range(20):
        words = fluent()
        rng.shuffle(words)
        rows.append((1000 + i, " ".join(words), "x"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, words string").repartition(4)
    got = {r.doc_id: r for r in lm_score.score(docs).collect()}
    assert len(got) == len(rows)
    assert min(got[i].score for i in range(400)) > max(got[1000 + i].score for i in range(20))


def test_odd_rows(spark):
    rows = [(1, None, "x"), (2, " \n ", "x"), (None, "The dog", "x"), (3, "the " * 50_000, "x"), (3, "again", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, words string")
    got = lm_score.score(docs).collect()
    assert sorted((r.doc_id or 0, r.n_words) for r in got) == [(0, 2), (1, 0), (2, 0), (3, 1), (3, 50_000)]
    assert all((r.log_likelihood, r.score) == (0.0, None) for r in got if not r.n_words)
    coded = lm_score.encode(docs.where("doc_id is null"), ["a", "the"]).collect()
    assert [(np.frombuffer(r.words, np.uint16).tolist(), r.rare) for r in coded] == [([2, lm_score.RARE], ["dog"])]


def test_made_up_words_score_below_rare_words(spark, monkeypatch):
    monkeypatch.setattr(lm_score.frequent, "__defaults__", (50,))  # all but a few words are rare
    rng = random.Random(7)
    names = [f"name{i}" for i in range(400)]
    say = lambda words: " ".join(f"the {w} is" for w in words)
    rows = [(i, say(rng.choices(names, k=30))) for i in range(300)]
    # made-up words for the test: each occurs once
    rows += [(1000 + i, say(f"qx{i}z{k}" for k in range(30))) for i in range(10)]
    long = "-" * 500
    rows += [(2000, f"{long} {long}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    counts = {r.word: r.n for r in lm_score.word_counts(docs).collect()}
    assert len(counts) == 2 + 400 + 300 + 1 and counts["the"] == 310 * 30 and max(map(len, counts)) == 64
    got = {r.doc_id: r.score for r in lm_score.score(docs).collect()}
    assert len(got) == len(rows)
    assert min(got[i] for i in range(300)) > max(got[1000 + i] for i in range(10)) + 0.5


def test_empty_table(spark):
    assert lm_score.score(spark.createDataFrame([], "doc_id long, text string")).count() == 0
