"""Rule-based quality filter with verdicts on whole hosts.

Each document is measured by simple counts. Documents that fail the base rules
go; and a host where most pages fail some rule goes as a whole. Few pages say
little about a host, so its failure rate is shrunk towards the rate of all hosts
with a beta prior fitted to the spread between hosts.

Everything is DataFrame functions: no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotecast.llm.common import WORD, fresh, stored

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once, also where ``body`` uses it inside lambdas."""
    return F.transform(F.array(value), body)[0]


def _repeat_words(words: Column) -> Column:
    """Words covered by 3-word windows that the text has twice or more."""

    def covered(at: Column) -> Column:
        # repeated windows start at ``at``, ascending: each covers the words up to the next start, 3 at most
        steps = F.transform(at, lambda p, j: F.least(F.lit(3), F.coalesce(F.get(at, j + 1) - p, F.lit(3))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, n: total + n)

    def repeated(windows: Column) -> Column:
        # windows sorted by hash: a repeated one has an equal neighbour
        def twice(w: Column, j: Column) -> Column:
            return F.coalesce(w["h"] == F.get(windows, j + 1)["h"], F.lit(False)) | F.coalesce(
                (j > 0) & (w["h"] == F.get(windows, j - 1)["h"]), F.lit(False))

        return let(F.sort_array(F.transform(F.filter(windows, twice), lambda w: w["i"])), covered)

    def of_hashes(hashes: Column) -> Column:
        pairs = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("long")).otherwise(
            let(pairs, repeated))

    hashes = F.transform(F.slice(words, 1, F.size(words) - 2),
                         lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))
    return F.when(F.size(words) < 4, F.lit(0).cast("long")).otherwise(let(hashes, of_hashes))


def measures(text: Column) -> Column:
    """Struct of :data:`COUNTS` (longs) over the whole text; null counts as empty."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(WORD))

    def of(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
            let(lines, lambda a: F.size(a) - F.size(F.array_distinct(a))).cast("long").alias("n_dup_lines"),
            _repeat_words(words).alias("n_repeat_words"))

    return let(F.regexp_extract_all(text, F.lit(f"({WORD})")), of)


def base_failed(m: Column, min_words: int = 50, max_repeat_pct: int = 50) -> Column:
    """Too few words, or too many of them in repeated passages."""
    return (m["n_words"] < min_words) | (100 * m["n_repeat_words"] > max_repeat_pct * m["n_words"])


def any_failed(m: Column) -> Column:
    """What counts against the host: the base rules, more than a symbol for every 4 words, or 10+ repeated lines."""
    return base_failed(m) | (4 * m["n_symbols"] > m["n_words"]) | (m["n_dup_lines"] >= 10)


def bad_hosts(pages: DataFrame, max_rate: float = 0.75) -> DataFrame:
    """Hosts whose shrunk failure rate is above ``max_rate``, from one row per page (``host``, boolean ``failed``).

    The prior is a beta distribution with the mean and between-host variance of
    the observed rates (method of moments, less the variance that sampling
    explains). A null host is a host of its own.
    """
    hosts = pages.groupBy("host").agg(F.count("*").alias("n"), F.sum(F.col("failed").cast("long")).alias("f"))
    hosts = stored(hosts, "host-failures")
    all_hosts = hosts.agg(F.count("*").alias("hosts"), F.sum("n").alias("n"), F.sum("f").alias("f"),
                          F.sum(F.col("f") * F.col("f") / F.col("n")).alias("ff")).first()
    if not all_hosts["n"]:
        return hosts.select("host").where("false")
    mean = all_hosts["f"] / all_hosts["n"]
    noise = mean * (1 - mean)
    between = all_hosts["ff"] / all_hosts["n"] - mean**2 - noise * all_hosts["hosts"] / all_hosts["n"]
    # hosts that differ no more than by chance are all held to the common rate; the weight is in pages
    weight = min(max(noise / between - 1, 1.0), 1e6) if between > 0 else 1e6
    return hosts.where((F.col("f") + mean * weight) / (F.col("n") + weight) > max_rate).select("host")


def judge(docs: DataFrame, host: str = "source", max_rate: float = 0.75) -> DataFrame:
    """``doc_id``, the counts of every whole ``text``, ``base_failed`` and ``kept``; one row per input row.

    Null and empty texts have no words and fail; rows with a null host share one
    host; repeated rows each count; other columns are ignored.
    """
    rows = docs.select("doc_id", docs[host].alias("host"), measures(docs["text"]).alias("m"))
    rows = stored(rows.select("doc_id", "host", "m.*", base_failed(F.col("m")).alias("base_failed"),
                              any_failed(F.col("m")).alias("failed")), "quality-counts")
    bad = bad_hosts(rows, max_rate).select(F.col("host").alias("bad"), F.lit(True).alias("is_bad"))
    return rows.join(bad, rows["host"].eqNullSafe(bad["bad"]), "left").select(
        "doc_id", *COUNTS, "base_failed", (~F.col("base_failed") & F.col("is_bad").isNull()).alias("kept"))


def marked(docs: DataFrame, base: str, rule: str) -> DataFrame:
    """``docs`` with two boolean columns: ``base`` for the base rules, ``rule`` for any rule; texts that go are null."""
    m = fresh(docs, "measures")
    rows = docs.withColumn(m, measures(docs["text"]))
    rows = rows.withColumns({base: base_failed(F.col(m)), rule: any_failed(F.col(m))}).drop(m)
    return rows.withColumn("text", F.when(~F.col(base), F.col("text")))


def keep_good(docs: DataFrame, host: str = "source", max_rate: float = 0.75) -> DataFrame:
    """The rows of ``docs`` that :func:`judge` keeps, with their columns.

    Every text is measured once: rows are stored with their verdicts, the hosts are
    judged from those narrow columns, and the stored rows are filtered. No text is
    shuffled, and rows need no unique id.
    """
    base, rule, bad_host = (fresh(docs, name) for name in ("base_failed", "rule_failed", "bad_host"))
    rows = stored(marked(docs, base, rule), "quality-marked", compression="zstd")
    bad = bad_hosts(rows.select(F.col(host).alias("host"), F.col(rule).alias("failed")), max_rate)
    bad = stored(bad.withColumnRenamed("host", bad_host), "bad-hosts")
    good = rows.where(~F.col(base)).drop(base, rule)
    return good.join(bad, good[host].eqNullSafe(bad[bad_host]), "left_anti")
