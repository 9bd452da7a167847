"""Drop lines that a site repeats on many of its pages (menus, notices, licence lines).

A line's share is the number of the host's pages that hold it, divided by the
host's pages. What is common on one site may be content on another, so shares are
never taken over all hosts.

Short lines meet by chance, so only a large share tells a menu from content. A long
line that several different pages share word for word is a pasted passage: for it
a far smaller share is enough. Below the share of a menu it is still content, so the
page with the smallest doc_id keeps it.

Everything is DataFrame functions: no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotecast.llm.common import WORD, fresh, stored


# A line of 20 or more words.
LONG = r"^(?:[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++){20}"


def _key(line: Column) -> Column:
    """64-bit key of a line without surrounding white space; odd for long lines."""
    key = F.xxhash64(F.btrim(line, F.lit(" \t\n\x0b\x0c\r")))
    return key.bitwiseAND(F.lit(-2).cast("long")).bitwiseOR(line.rlike(LONG).cast("long"))


def boilerplate(docs: DataFrame, host: str = "source", max_share: float = 0.02, min_pages: int = 3,
                long_share: float = 0.0002) -> DataFrame:
    """``host``, the keys ``lines`` of its boilerplate lines (on over ``max_share`` and at least ``min_pages`` pages), and ``kept``.

    For lines of 20 or more words ``long_share`` is enough, unless all their pages
    are exact copies of one; ``kept`` has a key of each such passage with the smallest
    ``doc_id`` that holds it. A page counts once however often it has the line. A host
    has at most its mean long lines per page divided by ``long_share`` such lines,
    and its mean lines per page divided by ``max_share`` others, whatever its size.
    """
    lines = F.filter(F.split(F.coalesce(docs["text"], F.lit("")), "\n", -1), lambda x: x.rlike(WORD))
    # the page itself is counted as the line with a null key
    keys = F.array_append(F.array_distinct(F.transform(lines, _key)), F.lit(None).cast("long"))
    held = docs.select(docs[host].alias("host"), F.xxhash64("text").alias("page"), "doc_id", F.explode(keys).alias("line"))
    counts = held.groupBy("host", "line").agg(F.count("*").alias("count"),
                                              (F.min("page") != F.max("page")).alias("pages_differ"),
                                              F.min("doc_id").alias("first_id"))
    counts = stored(counts.where((F.col("count") >= min_pages) | F.col("line").isNull()), "line-counts")
    pages = counts.where("line is null").select(F.col("host").alias("of"), F.col("count").alias("pages"))
    common = counts.where("line is not null").join(pages, F.col("host").eqNullSafe(F.col("of")))
    passage = (F.col("line").bitwiseAND(F.lit(1).cast("long")) == 1) & F.col("pages_differ")
    share = F.when(passage, min(long_share, max_share)).otherwise(max_share)
    pasted = F.col("count") <= max_share * F.col("pages")
    return common.where(F.col("count") > share * F.col("pages")).groupBy("host").agg(
        F.sort_array(F.collect_list("line")).alias("lines"),
        F.collect_list(F.when(pasted, F.xxhash64("line", "first_id"))).alias("kept"))


def drop_boilerplate(docs: DataFrame, host: str = "source", max_share: float = 0.02, min_pages: int = 3,
                     long_share: float = 0.0002) -> DataFrame:
    """``docs`` with boilerplate lines cut from ``text`` and their number in ``n_dropped`` (long).

    A pasted passage stays on the page with the smallest ``doc_id`` that holds it;
    rows without a doc_id keep it only if none of its pages has one. One row per input row. Null texts stay null; rows with a null host form one
    host; blank lines are never boilerplate. ``n_dropped`` replaces a column of that name.
    """
    of, keys, kept = (fresh(docs, name) for name in ("host_of_lines", "host_lines", "host_passages"))
    common = stored(boilerplate(docs, host, max_share, min_pages, long_share), "boilerplate").toDF(of, keys, kept)
    joined = docs.join(common, docs[host].eqNullSafe(common[of]), "left")
    lines = F.split(F.col("text"), "\n", -1)
    left = F.filter(lines, lambda x: ~(x.rlike(WORD) & F.array_contains(F.col(keys), _key(x))
                                       & ~F.array_contains(F.col(kept), F.xxhash64(_key(x), "doc_id"))))
    text = F.when(F.col(keys).isNull(), F.col("text")).otherwise(F.array_join(left, "\n"))
    dropped = F.when(F.col(keys).isNull() | F.col("text").isNull(), 0).otherwise(F.size(lines) - F.size(left))
    return joined.select(*[c for c in docs.columns if c.lower() not in ("text", "n_dropped")], text.alias("text"),
                         dropped.cast("long").alias("n_dropped"))
