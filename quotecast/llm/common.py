"""Helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from quotecast.session import job_dir, ship_package

# A word is a run of anything but the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"


def stored(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` to the cluster's shared folder and return the table read back.

    Cuts the lineage: later steps start from files that survive lost executors,
    and work shared by several steps runs once.
    """
    path = f"{job_dir(df.sparkSession, name)}/table"
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_python(spark: SparkSession) -> None:
    """Make this package importable by the Python workers of ``spark``."""
    ship_package(spark)


def pieces(batches: Iterator[pa.RecordBatch], column: str, most: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that ``column`` holds about ``most`` bytes in each (one row at least)."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
        start = total = 0
        for i, size in enumerate(sizes):
            if total and total + size > most:
                yield batch.slice(start, i - start)
                start, total = i, 0
            total += size
        if start < batch.num_rows:
            yield batch.slice(start)


def fresh(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it (in any case)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"{name}_"
    return name


def write_binary(df: DataFrame, column: str, path: str, end: bytes, per_file: int) -> None:
    """Write a binary column as raw files: each value followed by ``end``, ``per_file`` values a file at most.

    Spark's text writer copies bytes as they are, so the files go wherever Spark
    can write and a retried task replaces its own output.
    """
    (df.select(df[column].cast("string").alias("value")).write
     .option("lineSep", end.decode("ascii")).option("maxRecordsPerFile", per_file).text(path))


def read_binary(spark: SparkSession, path: str) -> DataFrame:
    """``content`` of every file that :func:`write_binary` put under ``path``."""
    return spark.read.format("binaryFile").load(path).select("content")
