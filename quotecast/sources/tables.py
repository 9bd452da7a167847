"""Table scans and sinks over Parquet folders.

Readers always declare the schema, so a scan never infers types and a
projection prunes columns at the Parquet reader. Writers never overwrite a path
that the same plan reads: full refreshes go to their own folder, and partition
replacement uses dynamic overwrite so only the partitions present in the new
data are replaced.
"""

from __future__ import annotations

import datetime as dt
import itertools
import os
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.dataset as pads
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from quotecast import schemas
from quotecast.session import ship_package

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_ESCAPED = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one of the input tables under ``root`` with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(root, name))


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_many_partitions(spark: SparkSession, path: str, schema: T.StructType, column: str) -> DataFrame:
    """The ``schema`` of a table with very many small partitions, where those of ``column`` (dates) are outermost.

    Opening a file costs Spark's reader far more than a few rows in it. On a mounted file system the tasks therefore
    share out the folders of ``column`` and read their files with Arrow.
    """
    root = _mounted_folder(spark, path)
    if not root:
        return read_parquet(spark, path, schema)
    stored = T.StructType([f for f in schema.fields if f.name != column])
    columns = to_arrow_schema(stored)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for value in (v for batch in batches for v in batch.column(0).to_pylist()):
            files = pads.dataset(f"{root}/{column}={value}", schema=columns, format="parquet")
            for part in itertools.batched(files.to_batches(use_threads=False), 1000):
                rows = pa.Table.from_batches(part, columns)
                named = pa.repeat(pa.scalar(None if value == NULL_PARTITION else value, pa.string()), rows.num_rows)
                yield from rows.append_column(column, named).combine_chunks().to_batches()

    folders = spark.createDataFrame([(v,) for v in partition_values(spark, path, column)], "value string")
    found = folders.mapInArrow(read, T.StructType([*stored.fields, T.StructField(column, T.StringType())]))
    return found.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def read_raw_day(raw: DataFrame, day: str | dt.date) -> DataFrame:
    """Rows of one landing day; a day that was never landed gives an empty result.

    On a folder partitioned by ``load_date`` the equality filter prunes the scan
    to that one partition; on a flat file it becomes a pushed Parquet filter.
    """
    return raw.where(F.col("load_date") == F.lit(str(day)).cast("date"))


def spread_partitions(df: DataFrame, partition_by: list[str], parallelism: int | None = None) -> DataFrame:
    """Hash rows on the partition columns over ``parallelism`` tasks (default: the cluster's cores).

    Each partition value then lands in exactly one task, so a write makes one
    file per partition and all tasks write at once. Without it a small
    shuffle may be coalesced into a single task that writes every partition
    in turn. Use it for tables with many small partitions (one per day and
    provider, one per month); a write with few large partition values keeps
    the data's own partitioning, so every task writes its share.
    """
    n = parallelism or df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n, *partition_by)


def overwrite(df: DataFrame, path: str, *, sort_by: list[str] | None = None,
              partition_by: list[str] | None = None, compression: str = "snappy", spread: bool = False) -> None:
    """Replace the table at ``path`` in full (truncate and insert), whatever the session's overwrite mode."""
    if partition_by and spread:
        df = spread_partitions(df, partition_by)
    if sort_by:
        df = df.sortWithinPartitions(*sort_by)
    writer = (df.write.mode("overwrite").option("partitionOverwriteMode", "static")
              .option("compression", compression))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by: list[str], *,
                       sort_by: list[str] | None = None, compression: str = "snappy", spread: bool = False) -> None:
    """Replace only the partitions that ``df`` has rows for; others stay untouched."""
    if spread:
        df = spread_partitions(df, partition_by)
    if sort_by:
        df = df.sortWithinPartitions(*sort_by)
    (df.write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .option("compression", compression)
       .partitionBy(*partition_by)
       .parquet(path))


def partition_folder(column: str, value: str | None) -> str:
    """The folder of a partition value, named as Spark names and reads it."""
    return f"{column}={_ESCAPED.sub(lambda m: f'%{ord(m[0]):02X}', value) if value else NULL_PARTITION}"


def create_partitions(df: DataFrame, path: str, partition_by: list[str], *,
                      sort_by: list[str] | None = None, compression: str = "snappy") -> None:
    """:func:`replace_partitions` for very many small partitions, each of which fits in a task's memory.

    On a mounted file system Spark's writer starts several ``chmod`` processes for every file, which cost far more
    than the few rows in it. A table that does not exist yet is written there with Arrow, one file per partition, and
    appears at ``path`` when it is whole. Any other table is left to Spark's writer.
    """
    spark = df.sparkSession
    fs, target = _hadoop_path(spark, path)
    if not _mounted_folder(spark, path) or fs.exists(target):
        replace_partitions(df, path, partition_by, sort_by=sort_by, compression=compression, spread=True)
        return
    ship_package(spark)
    staged = f"{path.rstrip('/')}-{uuid.uuid4().hex[:12]}"
    folder = _mounted_folder(spark, staged)
    suffix = "gz" if compression == "gzip" else compression

    def write(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        into = os.path.join(folder, *(partition_folder(c, v.as_py()) for c, v in zip(partition_by, key)))
        os.makedirs(into, exist_ok=True)
        rows = rows.drop_columns(partition_by)
        # a task that is run again puts the same file in place of the first
        part = f"{into}/.{uuid.uuid4().hex}"
        pq.write_table(rows.sort_by([(c, "ascending") for c in sort_by]) if sort_by else rows, part, compression=compression)
        os.replace(part, f"{into}/part-00000.{suffix}.parquet")
        return pa.table({"rows": [rows.num_rows]})

    # an empty text and null share a folder
    keys = {c: F.when(F.col(c).cast("string") != "", F.col(c).cast("string")) for c in partition_by}
    spread = spread_partitions(df.withColumns(keys), partition_by)
    written = spread.groupBy(*partition_by).applyInArrow(write, "rows long").agg(F.sum("rows")).first()[0]
    if written and not fs.rename(_hadoop_path(spark, staged)[1], target):
        raise OSError(f"cannot move {staged} to {path}")


def append(df: DataFrame, path: str, *, partition_by: list[str] | None = None,
           sort_by: list[str] | None = None, compression: str = "snappy", spread: bool = False) -> None:
    """Append rows to the table at ``path``, creating it when absent."""
    if partition_by and spread:
        df = spread_partitions(df, partition_by)
    if sort_by:
        df = df.sortWithinPartitions(*sort_by)
    writer = df.write.mode("append").option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def _hadoop_path(spark: SparkSession, path: str):
    """The file system of ``path``, and ``path`` as its object."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _mounted_folder(spark: SparkSession, path: str) -> str | None:
    """``path`` as a plain folder name when it is on a mounted file system, else None."""
    fs, hpath = _hadoop_path(spark, path)
    return fs.makeQualified(hpath).toUri().getPath() if fs.getUri().getScheme() == "file" else None


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a folder or file exists at ``path`` on its file system."""
    fs, hpath = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """Values of ``column`` that have a partition folder directly under ``path`` (a listing, no scan)."""
    if not exists(spark, path):
        return []
    fs, hpath = _hadoop_path(spark, path)
    prefix = f"{column}="
    return [st.getPath().getName()[len(prefix):] for st in fs.listStatus(hpath)
            if st.isDirectory() and st.getPath().getName().startswith(prefix)]


def clear_partitions(spark: SparkSession, path: str, schema: T.StructType, column: str,
                     values: list) -> None:
    """Empty the given partitions of the table at ``path`` with a static ``INSERT OVERWRITE``.

    Dynamic overwrite cannot empty a partition (an empty result touches
    nothing), so a partition whose new content is empty is overwritten with
    zero rows through a catalog table registered over ``path`` for the
    duration of the call.
    """
    if not values:
        return
    name = f"quotecast_clear_{abs(hash((path, column))) % 10**12}"
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields if f.name != column)
    ptype = next(f.dataType.simpleString() for f in schema.fields if f.name == column)
    data_cols = [f for f in schema.fields if f.name != column]
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({cols}, `{column}` {ptype}) USING parquet "
              f"PARTITIONED BY (`{column}`) LOCATION '{path}'")
    try:
        empty = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in data_cols)
        for v in values:
            spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION (`{column}` = {ptype.upper()} '{v}') "
                      f"SELECT {empty} WHERE false")
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
