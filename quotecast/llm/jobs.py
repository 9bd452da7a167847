"""Jobs over stored tables: each takes ``(spark, root)`` and applies one operator to a whole table under ``root``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from quotecast.llm import (collocations, decontaminate, line_dedup, lm_score, mixing, page_text, quality_model,
                           quality_rules, secrets, simhash, source_audit, token_files, web_archive)
from quotecast.session import job_dir


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{table}.parquet")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its SimHash fingerprint (3-word shingles) and its near-duplicate group (2 bits)."""
    return simhash.near_duplicates(read(spark, root, "documents"), shingle=3, max_bits=2)


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_files_index(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token files in doc_id order, and read each one's place, length and checksum back."""
    path = f"{job_dir(spark, 'tokens')}/files"
    token_files.write_tokens(read(spark, root, "documents"), path, tokenizer_path(), end_id=1)
    return token_files.token_index(spark, path).select("doc_id", "start", "n_tokens", "ids_crc32")


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its rule counts and whether it and its host pass."""
    return quality_rules.judge(read(spark, root, "documents"))


def site_line_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that its source repeats on over 2% of its pages, or 0.02% for long lines."""
    return line_dedup.drop_boilerplate(read(spark, root, "documents")).select("doc_id", "text", "n_dropped")


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the secrets found in it."""
    return secrets.scan(read(spark, root, "documents"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every document that holds a benchmark item with edits to 8% of its characters at most."""
    return decontaminate.benchmark_matches(read(spark, root, "documents"), read(spark, root, "benchmark"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the words that a mix of 150% of all words takes from it."""
    return mixing.mix(read(spark, root, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def page_archive(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages as WARC files, and read each one's record back."""
    path = f"{job_dir(spark, 'archive')}/files"
    web_archive.write_archive(read(spark, root, "pages"), path, date="2026-12-31T00:00:00Z")
    return web_archive.read_archive(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def fluency_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its pseudo-likelihood under a network trained on all of them."""
    return lm_score.score(read(spark, root, "documents"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its quality score, learned from the quality labels that are not held out."""
    return quality_model.score(read(spark, root, "documents"), read(spark, root, "labels"))


def source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """How far each source of a language lies from the others, and the ten terms that most set it apart."""
    return source_audit.divergence(read(spark, root, "documents"))


def page_articles(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return page_text.extract(read(spark, root, "pages")).select("page_id", "url", "text", "n_chars")


def phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 phrases of each language whose words hold together most firmly."""
    return collocations.collocations(read(spark, root, "documents"))
