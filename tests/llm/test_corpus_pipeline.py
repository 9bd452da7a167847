"""The stages one after another, on made-up documents whose fate is known."""

import os

import corpus_pipeline


def test_stages(spark, scratch):
    say = lambda name, n=80: " ".join(f"{name}{i}" for i in range(n))
    item = "A benchmark question of more than forty characters, with its answer."
    rows = [(i, say(f"w{i}x"), "en", "ab"[i % 2], 0) for i in range(40)]
    rows += [(100, "short", "en", "a", 0), (101, None, None, None, None), (102, say("w3x"), "en", "b", 0),
             (103, f"{say('q')} {item} {say('r')}", "en", "a", 0), (104, "again and again " * 50, "en", "a", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(os.path.join(scratch, "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(
        os.path.join(scratch, "benchmark.parquet"))

    gone = [{100, 101, 104}, {102}, {103}]
    left = {r[0] for r in rows}
    df = docs
    for (name, stage), out in zip(corpus_pipeline.STAGES, gone):
        df = stage(spark, df, scratch)
        left -= out
        assert df.columns == docs.columns and {r.doc_id for r in df.collect()} == left, name
    got = corpus_pipeline.run(spark, scratch).collect()
    # 1.5 times 20 documents each of two sources weighing 5 and 2: 40 and 20 documents
    assert sum(r.n_tokens > 80 for r in got) == len(got) == 60
    assert {r.doc_id for r in got} <= left
