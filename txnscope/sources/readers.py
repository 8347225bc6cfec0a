"""Reading inputs: Parquet or header CSV, chosen by suffix or detected.

Inputs are cast to their declared schema on load so that later stages see one
set of types whatever the source wrote, and a missing required column fails
the job before any work is scheduled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnscope import schemas

# Marker written for null in CSV output, so that an empty string stays an
# empty string when read back.
CSV_NULL = "\\N"
# Full microsecond precision for timestamps in CSV files.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
CSV_DATE_FORMAT = "yyyy-MM-dd"

CSV_READ_OPTIONS = {
    "header": "true",
    "nullValue": CSV_NULL,
    "emptyValue": "",
    "timestampFormat": CSV_TIMESTAMP_FORMAT,
    "dateFormat": CSV_DATE_FORMAT,
    "mode": "FAILFAST",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def path_format(path: str) -> str | None:
    """'parquet' for a .parquet or .parq suffix, 'csv' for .csv, in any case."""
    lower = path.rstrip("/").lower()
    if lower.endswith(".parquet") or lower.endswith(".parq"):
        return "parquet"
    if lower.endswith(".csv"):
        return "csv"
    return None


def _not_parquet(error: Exception) -> bool:
    """True when Spark failed because the files are not Parquet."""
    text = str(error)
    if "PATH_NOT_FOUND" in text or "Permission denied" in text or "AccessControl" in text:
        return False
    markers = ("not a Parquet file", "CANNOT_READ_FILE_FOOTER", "magic number", "UNABLE_TO_INFER_SCHEMA")
    return any(m in text for m in markers)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a header CSV folder or file.

    With a schema, no value or type is lost against the original: nulls are
    the marker ``\\N``, empty strings stay empty and spaces are kept.  Columns are
    matched by the names in the header, in any order: declared ones come first, others
    follow as text, and absent ones are not invented.  Files of one folder must
    share a header.  Without a schema, types are inferred from the data, as for an
    unknown delivery.
    """
    reader = spark.read.options(**CSV_READ_OPTIONS)
    if schema is not None:
        header = spark.read.options(**CSV_READ_OPTIONS).csv(path).columns
        declared = {f.name: f for f in schema.fields}
        found = T.StructType([declared.get(name, T.StructField(name, T.StringType())) for name in header])
        order = [f.name for f in schema.fields if f.name in header] + [name for name in header if name not in declared]
        frame = spark.read.options(**CSV_READ_OPTIONS).option("enforceSchema", "false").schema(found).csv(path)
        return frame.select(*(F.col(f"`{name}`") for name in order))
    return reader.option("inferSchema", "true").csv(path)


def read_any(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read ``path`` as Parquet or header CSV.

    A .parquet or .parq suffix (any case) means Parquet and .csv means CSV.
    Any other path is read as Parquet if it holds Parquet, else as CSV.  A
    missing path or a permission error is raised as it is, never retried as
    the other format.
    """
    fmt = path_format(path)
    if fmt == "parquet":
        return spark.read.parquet(path)
    if fmt == "csv":
        return read_csv(spark, path, schema)
    try:
        return spark.read.parquet(path)
    except Exception as error:
        if not _not_parquet(error):
            raise
    return read_csv(spark, path, schema)


def conform(df: DataFrame, schema: T.StructType, required: list[str]) -> DataFrame:
    """Cast ``df`` to ``schema``, failing early on a missing required column.

    Declared columns come first in declared order; columns the schema does
    not name are kept after them.  Optional declared columns that are absent
    are not invented.
    """
    present = set(df.columns)
    missing = [c for c in required if c not in present]
    if missing:
        raise ValueError(f"input is missing required column(s): {', '.join(missing)}")
    declared = [f for f in schema.fields if f.name in present]
    names = {f.name for f in declared}
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in declared]
    cols += [F.col(c) for c in df.columns if c not in names]
    return df.select(*cols)


def load_transactions(spark: SparkSession, path: str) -> DataFrame:
    """Read the transaction (payments) input with its declared schema."""
    raw = read_any(spark, path, schemas.TRANSACTIONS)
    return conform(raw, schemas.TRANSACTIONS, schemas.TRANSACTION_REQUIRED)


def load_customers(spark: SparkSession, path: str) -> DataFrame:
    """Read the customer dimension with its declared schema."""
    raw = read_any(spark, path, schemas.CUSTOMERS)
    return conform(raw, schemas.CUSTOMERS, schemas.CUSTOMER_REQUIRED)


def load_report_regions(spark: SparkSession, path: str) -> DataFrame:
    """Read the list of requested report regions (position, region)."""
    raw = read_any(spark, path, schemas.REPORT_REGIONS)
    return conform(raw, schemas.REPORT_REGIONS, ["position", "region"])


def report_regions_frame(spark: SparkSession, regions: list[str]) -> DataFrame:
    """Requested regions given in code, numbered from 1 in the order given."""
    rows = [(i + 1, r) for i, r in enumerate(regions)]
    return spark.createDataFrame(rows, schemas.REPORT_REGIONS)
