"""Rule counts against plain Python, and host verdicts by hand."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from quotecast.llm import quality_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def slow_counts(text):
    text = text or ""
    words = WORD.findall(text)
    windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    covered = {j for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for j in range(i, i + 3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(covered))


def test_counts_equal_plain_python(spark):
    rng = random.Random(5)
    texts = [None, "", " \t", "a b c", "a b c d", "x x x", "x x x x", "x\x1fy 😀 é z", "a b c a b c a b",
             "l1\nl2\nl1\n\n\n l1\nl1", "one " * 20_000]
    texts += ["".join(rng.choice(["a", "b", "c d", "#", "\n", " ", " ", "\r", "é|"]) for _ in range(rng.randrange(400)))
              for _ in range(150)]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    for r in df.select("i", quality_rules.measures(F.col("text")).alias("m")).collect():
        assert tuple(r.m) == slow_counts(texts[r.i]), texts[r.i]


GOOD = " ".join(f"word{i}" for i in range(60))


def pages(spark):
    rows = [(i, GOOD, "good") for i in range(40)] + [(100 + i, "short", "good") for i in range(4)]
    rows += [(200 + i, "short", "bad") for i in range(57)] + [(300 + i, GOOD, "bad") for i in range(3)]
    rows += [(400, "short", "new"), (401, GOOD, "new"), (500, GOOD, None), (501, None, None), (None, GOOD, "good")]
    return spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("bad_host", F.lit("x"))


def test_bad_hosts_go_and_small_ones_get_the_benefit_of_the_doubt(spark):
    kept = {r.doc_id: r.kept for r in quality_rules.judge(pages(spark)).collect()}
    assert [i for i, k in kept.items() if k] == [i for i in kept if i is None or i < 40 or i in (401, 500)]
    assert not kept[300]  # a good page of a bad host
    good = quality_rules.keep_good(pages(spark))
    assert good.columns == pages(spark).columns
    assert sorted(r.doc_id or 0 for r in good.collect()) == sorted(i or 0 for i, k in kept.items() if k)


def test_empty_table(spark):
    docs = pages(spark).where("false")
    assert quality_rules.judge(docs).count() == quality_rules.keep_good(docs).count() == 0


def test_no_python_in_the_plan(spark):
    for df in (quality_rules.marked(pages(spark), "base", "rule"), quality_rules.keep_good(pages(spark))):
        plan = df._jdf.queryExecution().toString()
        assert "Python" not in plan and "Arrow" not in plan


def test_each_text_is_measured_once(spark):
    def measured(df):
        return df._jdf.queryExecution().executedPlan().toString().count("regexp_extract_all")

    once = pages(spark).select(quality_rules.measures(F.col("text")).alias("m"))
    assert measured(quality_rules.marked(pages(spark), "base", "rule")) == measured(once) > 0
