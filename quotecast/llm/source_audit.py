"""How far the sources of a language differ in the words they use.

The counts form a matrix of sources by terms, most of it zeros. It is held as a quadtree: the
matrix is cut into square tiles, each tile into quarters, and so on down to single cells,
and quarters without a count are not stored. Two sources are compared by walking both of
their branches at once. Where a quarter is empty for both, every term in it adds the same
amount, so the number of its terms gives its price without looking at them.

Spark deals the tiles to tasks, so no task sees more than a square of the matrix. All arithmetic is on whole numbers.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotecast.llm.common import pieces, stored, with_python

# Letters stay (A-Z in lower case), and so does every byte of a character beyond ASCII; the rest separates terms.
_LETTERS = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256)).lower()

HELD = 400_000  # distinct terms a task counts before it hands them to Spark's own aggregation


def term_counts(docs: DataFrame) -> DataFrame:
    """``count`` of each ``term`` per ``lang`` and ``source``, and the number of ``docs`` that hold it.

    Each group also has a row with a null term.
    """
    def rows(groups):
        for (lang, source), (count, held) in groups.items():
            terms = list(count)
            n = len(terms) + 1
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * n, pa.string()), pa.array([source] * n, pa.string()),
                 pa.array([*terms, None], pa.binary()).cast("string"), pa.array([*count.values(), 0], pa.int64()),
                 pa.array([*(held[t] for t in terms), 0], pa.int64())], ["lang", "source", "term", "count", "docs"])

    def count(batches):
        groups = defaultdict(lambda: (Counter(), Counter()))
        for batch in batches:
            for part in pieces([batch], "text", 2 << 20):
                texts = part.column("text").cast("binary").to_pylist()
                for lang, source, text in zip(part.column("lang").to_pylist(), part.column("source").to_pylist(), texts):
                    terms = text.translate(_LETTERS).split()
                    seen, held = groups[lang, source]
                    seen.update(terms)
                    held.update(set(terms))
                if sum(len(seen) for seen, _ in groups.values()) > HELD:
                    yield from rows(groups)
                    groups.clear()
        yield from rows(groups)

    texts = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    found = texts.mapInArrow(count, "lang string, source string, term string, count long, docs long")
    return found.groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))


def _weight(count: str) -> Column:
    """A smoothed share of ``total`` in parts of a thousand million; the sum is over ``terms`` terms."""
    whole = f"(cast({count} as decimal(20, 0)) + 2) * 1000000000"
    return F.expr(f"1 + cast(({whole}) div (cast(total as decimal(20, 0)) + 2 * terms) as long)")


def _distance(p: str, q: str) -> Column:
    return F.expr(f"(({p} - {q}) * ({p} - {q})) div ({p} + {q})")


def _levels(cells: np.ndarray) -> list[np.ndarray]:
    """Which quarters hold a count, from the whole tile down to its cells."""
    levels = [cells > 0]
    while levels[0].shape[0] > 1:
        a = levels[0]
        levels.insert(0, a[::2, ::2] | a[1::2, ::2] | a[::2, 1::2] | a[1::2, 1::2])
    return levels


def compare_rows(a: np.ndarray, b: np.ndarray, rest_a: np.ndarray, rest_b: np.ndarray,
                 once: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Summed distance of each row of tile ``a`` to each of ``b`` over the columns where either has a weight.

    Tiles hold weights, 0 where nothing was counted; ``rest_a`` and ``rest_b`` are the weights those cells stand
    for. Returns the sums and the number of columns in them; the columns left out are empty in both rows.
    ``once`` leaves out pairs whose first row isn't above the second, for a tile compared with itself.
    """
    side = len(a)
    rows_a = rows_b = columns = np.zeros(1, np.int64)
    quarter = np.array([(i, j, k) for i in (0, 1) for j in (0, 1) for k in (0, 1)]).T
    for level, (full_a, full_b) in enumerate(zip(_levels(a), _levels(b))):
        if level:
            rows_a, rows_b, columns = ((2 * x[:, None] + q).ravel() for x, q in zip((rows_a, rows_b, columns), quarter))
        met = full_a[rows_a, columns] | full_b[rows_b, columns]
        if once:
            met &= rows_a <= rows_b
        rows_a, rows_b, columns = rows_a[met], rows_b[met], columns[met]
    p, q = a[rows_a, columns], b[rows_b, columns]
    p, q = np.where(p > 0, p, rest_a[rows_a]), np.where(q > 0, q, rest_b[rows_b])
    pairs = rows_a * side + rows_b
    # a distance is at most 2**31 and a tile has few columns, so these sums are exact in floating point too
    sums = np.bincount(pairs, (p - q) ** 2 // (p + q), side * side).astype(np.int64)
    return sums.reshape(side, side), np.bincount(pairs, minlength=side * side).reshape(side, side)


def _tiles(side: int):
    """Compares the rows of one stripe's tiles: gives ``lang``, the rows' numbers ``a`` < ``b``, ``sum`` and ``met``."""
    def compare(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        lang, upper, lower, _ = (k.as_py() for k in key)
        row, weight = table.column("row").to_numpy(), table.column("weight").to_numpy()
        terms = table.column("term").combine_chunks().dictionary_encode()
        column = terms.indices.fill_null(-1).to_numpy(zero_copy_only=False)
        rest = {}
        for block in (upper, lower):
            mine = (column < 0) & (row // side == block)
            rest[block] = np.ones(side, np.int64)
            rest[block][row[mine] % side] = weight[mine]
        sums = met = np.zeros((side, side), np.int64)
        for start in range(0, len(terms.dictionary), side):
            cells = {}
            for block in (upper, lower):
                mine = (row // side == block) & (column >= start) & (column < start + side)
                cells[block] = np.zeros((side, side), np.int64)
                cells[block][row[mine] % side, column[mine] - start] = weight[mine]
            more = compare_rows(cells[upper], cells[lower], rest[upper], rest[lower], upper == lower)
            sums, met = sums + more[0], met + more[1]
        a, b = np.nonzero(met)
        once = a + upper * side < b + lower * side
        a, b = a[once], b[once]
        return pa.table({"lang": pa.array([lang] * len(a), pa.string()), "a": a + upper * side, "b": b + lower * side,
                         "sum": sums[a, b], "met": met[a, b]})
    return compare


def divergence(docs: DataFrame, min_docs: int = 10, top: int = 10, side: int = 256, stripe: int = 2048) -> DataFrame:
    """How far each ``source`` of a ``lang`` lies from the others, and the terms that set it apart.

    Only terms in at least ``min_docs`` documents of the language count. A source gives each of
    them the weight ``p = 1 + 1000000000 * (count + 2) // (N + 2 * V)``, ``N`` being its counted
    terms and ``V`` the number of different ones. Two weights differ by ``(p - q)**2 // (p + q)``.

    Rows with part ``pair`` give, for every other source (``item``), the sum of that over all terms.
    Rows with part ``term`` give the ``top`` terms that the source uses more than its language does.
    ``rank`` follows the value, then the item. Tiles have ``side`` rows and columns (a power of two),
    and a task compares about ``stripe`` terms at a time.

    Null ``lang``, ``source`` and ``text`` are empty strings; repeated rows count each time; other
    columns are ignored. A source without terms still has its pairs. An empty table gives no rows.
    """
    with_python(docs.sparkSession)
    counts = stored(term_counts(docs), "term-counts")
    terms = stored(counts.where("term is not null").groupBy("lang", "term").agg(F.sum("count").alias("all"), F.sum("docs").alias("held"))
                   .where(F.col("held") >= min_docs).select("lang", "term", "all"), "terms")
    langs = terms.groupBy("lang").agg(F.sum("all").alias("total"), F.count("*").alias("terms"))
    cells = stored(counts.drop("docs").join(terms, ["lang", "term"]), "counted-terms")

    # one row per source: its number within the language, its total, and the weight of a term it never uses
    number = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    groups = (counts.where("term is null").select("lang", "source")
              .join(cells.groupBy("lang", "source").agg(F.sum("count").alias("total")), ["lang", "source"], "left")
              .join(langs.select("lang", "terms"), "lang", "left").fillna(0, ["total", "terms"]))
    groups = stored(groups.select("lang", "source", number.alias("row"), "total", "terms",
                                  F.when(F.col("terms") > 0, _weight("0")).otherwise(1).alias("rest")), "sources")
    weighed = cells.join(groups, ["lang", "source"]).select("lang", "source", "row", "term", "terms", "all",
                                                            _weight("count").alias("weight"))

    # deal the matrix out in tiles: stripes of terms by pairs of blocks of sources
    stripes = F.ceil(F.col("terms") / stripe)
    blocks = groups.groupBy("lang").agg((F.max("row") / side).cast("int").alias("last"))
    heads = groups.where("terms > 0").select("lang", "row", F.lit(None).cast("string").alias("term"), F.col("rest").alias("weight"),
                                             F.explode(F.sequence(F.lit(0).cast("long"), stripes - 1)).alias("stripe"))
    filled = weighed.select("lang", "row", "term", "weight", F.pmod(F.xxhash64("term"), stripes).alias("stripe"))
    block = (F.col("row") / side).cast("int")
    dealt = heads.unionByName(filled).join(blocks, "lang").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("last"))))
    dealt = dealt.select("lang", F.least(block, "other").alias("upper"), F.greatest(block, "other").alias("lower"), "stripe",
                         "row", "term", "weight")
    summed = (dealt.groupBy("lang", "upper", "lower", "stripe").applyInArrow(_tiles(side), "lang string, a long, b long, sum long, met long")
              .groupBy("lang", "a", "b").agg(F.sum("sum").alias("sum"), F.sum("met").alias("met")))
    summed = stored(summed, "source-pairs")

    one = groups.select("lang", "source", F.col("row").alias("x"), F.col("rest").alias("p"), "terms")
    two = groups.select("lang", F.col("source").alias("item"), F.col("row").alias("y"), F.col("rest").alias("q"))
    pairs = one.join(two, "lang").where("x <> y").withColumn("a", F.least("x", "y").cast("long")).withColumn(
        "b", F.greatest("x", "y").cast("long"))
    empty = (F.col("terms") - F.coalesce("met", F.lit(0))) * _distance("p", "q")
    pairs = pairs.join(summed, ["lang", "a", "b"], "left").select(
        "lang", "source", F.lit("pair").alias("part"), "item", (F.coalesce("sum", F.lit(0)) + empty).alias("value"))

    shares = terms.join(langs, "lang").select("lang", "term", _weight("all").alias("q"))
    marked = weighed.join(shares, ["lang", "term"]).where("weight > q").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), _distance("weight", "q").alias("value"))

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    marked = marked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return pairs.withColumn("rank", F.row_number().over(order)).unionByName(marked)
