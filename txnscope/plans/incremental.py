"""Daily incremental merge of new transactions into a stored monthly table.

The stored table lives in ``<table>/versions/version=<day>``, one snapshot
per merged day, and ``<table>/merged_days`` logs each completed merge.  A run
reads the latest logged snapshot, aggregates only the rows loaded after that
day, adds them to the matching (Region, YearMonth) groups and writes a new
snapshot; the log entry is appended only after the snapshot is complete, so a
run that stopped part way is simply done again.  The monthly table has one
row per region and month, so rewriting it each day is cheap at any input
size; the input rows are read only for the new days.

Counts and exact cent totals are stored alongside the outputs so that the
mean can be recomputed after any number of merges.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnscope.functions import money_cents, money_mean
from txnscope.operators.clean import clean_transactions
from txnscope.operators.enrich import enrich_transactions

KEYS = ["Region", "YearMonth"]
STATE_SCHEMA = (
    "Region string, YearMonth string, NumTrans bigint, TotalCents bigint, "
    "Amounts bigint, NumNegatives bigint"
)


def utc_midnight(day: dt.date):
    """The instant a UTC calendar day starts, as a timestamp literal."""
    return F.lit(dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc))


def _log_path(table: str) -> str:
    return f"{table}/merged_days"


def _version_path(table: str, day: dt.date) -> str:
    return f"{table}/versions/version={day.isoformat()}"


def last_merged_day(spark: SparkSession, table: str) -> dt.date | None:
    """The last LoadedAt day merged into ``table``, None before the first run."""
    try:
        row = spark.read.parquet(_log_path(table)).agg(F.max("day").alias("day")).first()
    except AnalysisException as error:
        if "PATH_NOT_FOUND" in str(error):
            return None
        raise
    return row["day"]


def _state(spark: SparkSession, table: str, day: dt.date | None) -> DataFrame:
    if day is None:
        return spark.createDataFrame([], STATE_SCHEMA)
    return spark.read.schema(STATE_SCHEMA).parquet(_version_path(table, day))


def merge_monthly_increment(
    spark: SparkSession,
    transactions: DataFrame,
    customers: DataFrame,
    table: str,
    through_day: dt.date,
) -> bool:
    """Merge rows loaded after the last merged day, up to ``through_day``.

    Days are UTC calendar days of LoadedAt.  Returns False, changing
    nothing, when ``through_day`` is already merged.
    """
    last = last_merged_day(spark, table)
    if last is not None and through_day <= last:
        return False
    # A half-open range of UTC instants rather than a test on to_date(), so
    # the filter reaches the Parquet scan and skips row groups whose LoadedAt
    # statistics fall outside it; deliveries arrive in LoadedAt order.
    new_rows = transactions.where(F.col("LoadedAt") < utc_midnight(through_day + dt.timedelta(days=1)))
    if last is not None:
        new_rows = new_rows.where(F.col("LoadedAt") >= utc_midnight(last + dt.timedelta(days=1)))
    increment = enrich_transactions(clean_transactions(new_rows), customers).groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("NumTrans"),
        F.sum(money_cents("Amount")).alias("TotalCents"),
        F.count(money_cents("Amount")).alias("Amounts"),
        F.count_if(F.col("Amount") < 0).alias("NumNegatives"),
    )
    merged = _state(spark, table, last).unionByName(increment).groupBy(*KEYS).agg(
        F.sum("NumTrans").cast("long").alias("NumTrans"),
        F.sum("TotalCents").cast("long").alias("TotalCents"),
        F.sum("Amounts").cast("long").alias("Amounts"),
        F.sum("NumNegatives").cast("long").alias("NumNegatives"),
    )
    merged.write.mode("overwrite").parquet(_version_path(table, through_day))
    spark.createDataFrame([(through_day,)], "day date").write.mode("append").parquet(_log_path(table))
    return True


def read_monthly_table(spark: SparkSession, table: str) -> DataFrame:
    """The stored monthly table as of the last merge, in the monthly layout."""
    state = _state(spark, table, last_merged_day(spark, table))
    return state.select(
        *KEYS,
        "NumTrans",
        (F.col("TotalCents").cast("double") / F.lit(100.0)).alias("TotalAmt"),
        money_mean(F.col("TotalCents"), F.col("Amounts")).alias("AvgAmt"),
        "NumNegatives",
    ).orderBy(*[F.col(k).asc_nulls_first() for k in KEYS])
