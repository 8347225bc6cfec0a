"""Writing outputs: header CSV folders, single-file CSV and Parquet.

Every write replaces the target folder whole (mode ``overwrite``), so a run
that stopped half way is repaired by running it again.
"""

from __future__ import annotations

from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnscope.sources.readers import CSV_DATE_FORMAT, CSV_NULL, CSV_TIMESTAMP_FORMAT, read_csv

CSV_WRITE_OPTIONS = {
    "header": "true",
    "nullValue": CSV_NULL,
    "emptyValue": '""',
    "timestampFormat": CSV_TIMESTAMP_FORMAT,
    "dateFormat": CSV_DATE_FORMAT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


# Smaller files than the default codec gives, for tables that are written whole again and again.
PARQUET_WRITE_OPTIONS = {"compression": "zstd"}


def write_table(df: DataFrame, path: str, kind: str = "parquet", single_file: bool = False, compressed: bool = False) -> str:
    """Replace the folder ``path`` by the rows of ``df`` as ``parquet`` or header ``csv``; return it.

    ``single_file`` keeps the row order in one data file, which one task
    writes whole: meant for small outputs.  ``compressed`` writes CSV parts as
    ``.csv.gz``, which readers open like plain ones: meant for tables of all transactions.
    """
    options = CSV_WRITE_OPTIONS if kind == "csv" else PARQUET_WRITE_OPTIONS
    if compressed and kind == "csv":
        options = options | {"compression": "gzip"}
    (df.coalesce(1) if single_file else df).write.save(path, format=kind, mode="overwrite", **options)
    return path


def write_partitioned(df: DataFrame, path: str, column: str = "Region", complete: Callable[[DataFrame], DataFrame] | None = None) -> str:
    """Write Parquet with one sub-folder per distinct value of ``column``.

    Rows are range-partitioned on (value, row hash) first: each task then holds
    one or two values, so the table is written as about one file per task
    instead of one per task and value, and a value holding a large share of
    the rows still spreads over many tasks.  Folder names cannot tell a null
    from an empty string, so ``column`` must not be null.  ``complete`` adds columns that
    follow from the others once the rows are in place, so that they are not shuffled.
    """
    spread = F.xxhash64(*[F.col(c) for c in df.columns])
    placed = df.repartitionByRange(F.col(column), spread)
    rows = complete(placed) if complete else placed
    rows.write.options(**PARQUET_WRITE_OPTIONS).mode("overwrite").partitionBy(column).parquet(path)
    return path


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType, column: str = "Region") -> DataFrame:
    """Read a table written by :func:`write_partitioned`.

    A filter on ``column`` reads only the folders it needs.  The declared
    schema keeps values such as '007' as text, and the folder without a
    name holds the empty string.
    """
    df = spark.read.schema(schema).parquet(path)
    return df.withColumn(column, F.coalesce(column, F.lit(""))).select(*schema.names)


def read_in_order(spark: SparkSession, path: str) -> DataFrame:
    """Rows of a Parquet folder that was written sorted, in that order and without another sort.

    Part files are numbered in row order, and a union gives its sides one after the other.
    """
    whole = spark.read.parquet(path)
    parts = [spark.read.schema(whole.schema).parquet(unquote(name)) for name in sorted(whole.inputFiles())]
    while len(parts) > 1:  # in pairs, so that the plan stays shallow
        parts = [parts[i].union(parts[i + 1]) if i + 1 < len(parts) else parts[i] for i in range(0, len(parts), 2)]
    return parts[0] if parts else whole


def read_csv_output(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV folder written by :func:`write_table` with its schema."""
    return read_csv(spark, path, schema)
