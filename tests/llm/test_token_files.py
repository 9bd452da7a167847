"""Token files: exact round trips, random access and word-wise encoding."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quotecast.llm import jobs, token_files

PATH = jobs.tokenizer_path()


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(PATH)


@given(st.lists(st.one_of(st.integers(0, 300), st.integers(0, 2**32 - 1)), max_size=3000), st.randoms())
@settings(max_examples=40, deadline=None)
def test_any_token_is_read_without_its_neighbours(ids, rng):
    data = b"??" + token_files.pack(3, 4, [7, None], np.array([len(ids), 0]), np.array(ids, dtype=np.uint32))
    segment = token_files.Segment(data, 2)
    assert segment.tokens().tolist() == ids
    assert (segment.doc_ids, segment.task, segment.number) == ([7, None], 3, 4)
    for i in rng.sample(range(len(ids)), min(50, len(ids))):
        assert segment.token(i) == ids[i]
    with pytest.raises(IndexError):
        segment.token(len(ids))


@given(st.lists(st.text(st.one_of(st.characters(codec="utf-8"), st.sampled_from("aAeéÉß×²1hH'sTt.,<|>_ \t\ṉ́ "))),
                max_size=5))
@settings(max_examples=300, deadline=None)
def test_word_by_word_equals_whole_texts(texts):
    whole = Tokenizer.from_file(PATH) if not hasattr(test_word_by_word_equals_whole_texts, "t") else None
    if whole:
        test_word_by_word_equals_whole_texts.t = whole
    texts = [*texts, "Don't stop.'S <|endoftext|>x it's.'ll H̱", "Über-Größe: ÉTÉ42, a<b|c <|ENDOFTEXT|> x1y22..z <<|endoftext|>"]
    lengths, ids = token_files.WordEncoder(PATH).encode(pa.array(texts, pa.string()))
    want = [test_word_by_word_equals_whole_texts.t.encode(t, add_special_tokens=False).ids for t in texts]
    assert lengths.tolist() == [len(w) for w in want]
    assert ids.tolist() == [i for w in want for i in w]


def test_files_hold_all_documents_in_order(spark, scratch, tokenizer):
    rng = random.Random(4)
    rows = [(i, " ".join(rng.choices(["Hello,", "world", "strange-word" + str(i), "été"], k=rng.randrange(80))), "x")
            for i in rng.sample(range(10_000), 300)]
    rows += [(20_000, None, None), (20_001, "", None), (20_002, "word " * 30_000, None), (None, "no id", None),
             (20_003, "twice", None), (20_003, "twice", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(5)
    path = os.path.join(scratch, "tokens")
    token_files.write_tokens(docs, path, PATH, end_id=1, segment_tokens=2000)
    got = token_files.token_index(spark, path).orderBy("start").collect()
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0))
    start = 0
    for r, (doc_id, text, _) in zip(got, rows, strict=True):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert (r.doc_id, r.start, r.n_tokens) == (doc_id, start, len(ids))
        assert r.ids_crc32 == zlib.crc32(np.array(ids, dtype="<u4").tobytes())
        start += len(ids)


def test_empty_table(spark, scratch):
    path = os.path.join(scratch, "tokens")
    token_files.write_tokens(spark.createDataFrame([], "doc_id long, text string"), path, PATH, end_id=1)
    assert token_files.token_index(spark, path).count() == 0
