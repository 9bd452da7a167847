"""Boilerplate lines against plain Python."""

import random
import re
import time
from collections import Counter, defaultdict

from quotecast.llm import line_dedup


def slow(rows, share=0.1, least=3):
    pages, holds = Counter(), defaultdict(Counter)
    strip = " \t\n\x0b\x0c\r"
    for _, text, host, _ in rows:
        pages[host] += 1
        holds[host].update({x.strip(strip) for x in (text or "").split("\n") if x.strip(strip)})
    out = []
    for i, text, host, _ in rows:
        lines = text.split("\n") if text is not None else []
        left = [x for x in lines if not (
            x.strip(strip) and holds[host][x.strip(strip)] >= max(least, share * pages[host] + 1e-9))]
        out.append((i, None if text is None else "\n".join(left), len(lines) - len(left)))
    return out


def test_equals_plain_python(spark):
    rng = random.Random(8)
    rows = []
    for i in range(400):
        host = rng.choice(["a", "a", "a", "b", None, f"own{i}"])
        lines = [f"text {rng.randrange(2000)}" for _ in range(5)] + rng.choices(["Menu", " Menu\r", "", "Rare", "About"], [
            9, 3, 5, 1, 5], k=3)
        rng.shuffle(lines)
        rows.append((i, "\n".join(lines), host, 7))
    rows += [(400, None, "a", 7), (401, "", "a", 7), (402, "Menu\n" * 5000, "b", 7), (402, "Menu\n" * 5000, "b", 7)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, host_lines int")
    got = line_dedup.drop_boilerplate(df, max_share=0.1)
    assert set(got.columns) == {*df.columns, "n_dropped"}
    rows_got = sorted((r.doc_id, r.text, r.n_dropped) for r in got.collect() if r.text is not None)
    want = slow(rows)
    assert rows_got == sorted(w for w in want if w[1] is not None)
    assert sum(n for _, _, n in want) > 100 and re.search("text", want[0][1])


def test_passages_on_few_pages_of_a_large_host(spark):
    passage = " ".join(f"word{i}" for i in range(25))
    article = " ".join(f"story{i}" for i in range(25))
    rows = [(i, f"page {i}\nsmall note\n{passage}" if i % 1500 == 0 else f"page {i}", "large") for i in range(6000)]
    rows += [(6000 + i, article, "large") for i in range(4)]  # exact copies keep their content
    got = line_dedup.drop_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    want = {i: (text.removesuffix(f"\n{passage}"), int(passage in text)) for i, text, _ in rows}
    want[0] = (rows[0][1], 0)  # the first page keeps the passage
    assert {r.doc_id: (r.text, r.n_dropped) for r in got.collect()} == want
    assert sum(n for _, n in want.values()) == 3


def test_a_long_menu_line_goes_from_every_page(spark):
    notice = " ".join(f"word{i}" for i in range(25))
    rows = [(i, f"page {i}\n{notice}", "x") for i in range(9)] + [(None, f"page\n{notice}", "x")]
    got = line_dedup.drop_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert {r.text for r in got} == {"page", *(f"page {i}" for i in range(9))}


def test_long_white_space_takes_seconds(spark):
    gap = f"a{' ' * 1_000_000}b"
    start = time.monotonic()
    rows = [(i, f"{gap}\n {gap}{i} ", "x") for i in range(4)]
    got = line_dedup.drop_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert {r.doc_id: r.text for r in got} == {i: f" {gap}{i} " for i in range(4)}
    assert time.monotonic() - start < 60


def test_empty_table(spark):
    assert line_dedup.drop_boilerplate(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0
