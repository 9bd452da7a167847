"""Held-out accuracy of the classifier learned from positives and unlabelled text."""

import os
import random
import zlib

import numpy as np

from quotecast.llm import quality_model


def test_held_out_accuracy(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    docs, labels = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "labels"))
    scored = quality_model.score(docs, labels)
    assert scored.count() == docs.count()
    test = scored.join(labels, "doc_id").where("held_out").collect()
    assert all(zlib.crc32(str(r.doc_id).encode()) % 5 == 0 for r in test)
    assert sum(r.predicted == r.quality for r in test) >= 0.95 * len(test)


def test_held_out_labels_are_not_read(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    docs, labels = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "labels"))
    turned = labels.selectExpr("doc_id", "if(crc32(cast(string(doc_id) as binary)) % 5 = 0, 1 - quality, quality) quality")
    assert sorted(quality_model.score(docs, labels).collect()) == sorted(quality_model.score(docs, turned).collect())


def test_bad_documents_are_told_without_any_example():
    rng = np.random.default_rng(7)
    good, bad = rng.normal(1, 1, (900, 5)), rng.normal(-2, 1, (200, 5))
    model = quality_model.fit(good[:300], np.vstack([good[300:700], bad[:100]]), prior=0.8)
    assert (model.score(good[700:]) >= 0.5).mean() > 0.97 and (model.score(bad[100:]) < 0.5).mean() > 0.9


def test_odd_rows(spark):
    rng = random.Random(8)
    rows = [(i, " ".join(rng.choices(["some", "Plain", "text."], k=50)), 3.0) for i in range(50)]
    rows += [(60, None, 1.0), (61, "", 1.0), (None, "no id", 1.0), (1, "again", 1.0), (62, "long " * 400_000, 1.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, 1 if i % 9 else None) for i in range(40)] + [(None, 1)], "doc_id long, quality int")
    got = quality_model.score(docs, labels).collect()
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got)
    assert all(r.score == 0.5 for r in quality_model.score(docs, labels.where("false")).collect())
    assert quality_model.score(docs.where("false"), labels).count() == 0
