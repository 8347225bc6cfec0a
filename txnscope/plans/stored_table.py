"""A stored outlier table that each run brings up to date with newly delivered rows.

The table is a folder:

* ``rows/run=<day>/block=<n>``: settled and enriched transactions.  A block is a range of
  transaction numbers.  A run writes only the blocks that its rows fall into, again and whole.
* ``monthly/run=<day>``: rows, cents, amounts and negatives per region and month.
* ``amounts/run=<day>``: how often each amount occurs in each region.
* ``quartiles/run=<day>``: exact quartiles per region, found from those counts.
* ``log``: one entry per completed run, with the run that holds the current copy of each block.

A new version of a transaction adds its own values to the counts and takes back those of
the version it replaces.  Fences are attached when the table is read, so a run never
rewrites old rows only because quartiles moved.  All parts of a run become visible at
once, with its log entry.  A run that stopped earlier has changed nothing and is simply done again.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnscope.functions import money_cents, money_mean
from txnscope.operators.clean import clean_joined, clean_transactions, latest_versions, split_schema_violations, unique_customers
from txnscope.operators.enrich import enrich_transactions
from txnscope.operators.joins import DEFAULT_BROADCAST_MAX_ROWS, left_join_dimension
from txnscope.operators.outliers import attach_fences
from txnscope.operators.quantiles import exact_quartiles
from txnscope.operators.summaries import MONTHLY_KEYS
from txnscope.plans.incremental import utc_midnight
from txnscope.schemas import ENRICHED
from txnscope.session import discard_dir, fresh_dir
from txnscope.sources.sinks import PARQUET_WRITE_OPTIONS, write_table

# Transaction numbers per block: large enough for whole files, small enough that a
# day's late and repeated rows touch few blocks.
BLOCK_SIZE = 50_000_000
_MEASURES = ["NumTrans", "Cents", "Amounts", "NumNegatives"]
_CLEANED = ["Status_clean", "NegativeFlag", "YearMonth"]
_LOG = "day date, run string, blocks map<bigint, string>"


@dataclass(frozen=True)
class TableState:
    """What the last completed run left: its day, its name and where each block lies."""

    day: dt.date | None
    run: str | None
    blocks: dict[int, str]


def table_state(spark: SparkSession, table: str) -> TableState:
    """The state after the last completed run; empty before the first."""
    try:
        last = spark.read.schema(_LOG).parquet(f"{table}/log").orderBy(F.desc("day"), F.desc("run")).first()
    except AnalysisException as error:
        if "PATH_NOT_FOUND" not in str(error):
            raise
        last = None
    return TableState(last["day"], last["run"], last["blocks"]) if last else TableState(None, None, {})


def _stored_rows(spark: SparkSession, table: str, blocks: dict[int, str], schema: T.StructType = ENRICHED) -> DataFrame:
    paths = [f"{table}/rows/run={run}/block={block}" for block, run in sorted(blocks.items())]
    return spark.read.parquet(*paths) if paths else spark.createDataFrame([], schema)


def _signed_sums(changes: DataFrame, stored: DataFrame | None, keys: list[str], measures: list[str]) -> DataFrame:
    """Stored sums plus changes; groups without any row left are dropped."""
    both = changes if stored is None else stored.unionByName(changes)
    return both.groupBy(*keys).agg(*[F.sum(m).cast("long").alias(m) for m in measures]).where(F.col(measures[0]) != 0)


def _block(block_size: int) -> Column:
    return F.floor(F.col("TransactionID") / F.lit(block_size)).cast("long")


def _write_rows(rows: DataFrame, table: str, run: str, block_size: int) -> None:
    """Write whole blocks of a run; nobody reads them before its log entry."""
    placed = rows.withColumn("block", _block(block_size))
    placed.write.options(**PARQUET_WRITE_OPTIONS).mode("overwrite").partitionBy("block").parquet(f"{table}/rows/run={run}")


def _publish(spark: SparkSession, table: str, state: TableState, day: dt.date, run: str, added: DataFrame, removed: DataFrame, changed: set[int]) -> None:
    """Write the new sums and quartiles, then the log entry that makes them and the ``changed`` blocks visible."""
    sides = [side.select("Region", "YearMonth", "Amount", F.lit(sign).alias("sign")) for side, sign in ((added, 1), (removed, -1))]
    changes = sides[0].union(sides[1])
    cents, sign = money_cents("Amount"), F.col("sign")
    monthly = changes.select(
        *MONTHLY_KEYS, sign.alias("NumTrans"), F.coalesce(sign * cents, F.lit(0)).alias("Cents"),
        F.when(cents.isNotNull(), sign).otherwise(0).alias("Amounts"), F.when(F.col("Amount") < 0, sign).otherwise(0).alias("NumNegatives"),
    )
    amounts = changes.select("Region", "Amount", sign.alias("Rows"))
    before = lambda part: spark.read.parquet(f"{table}/{part}/run={state.run}") if state.run else None
    write_table(_signed_sums(monthly, before("monthly"), MONTHLY_KEYS, _MEASURES), f"{table}/monthly/run={run}")
    counts = spark.read.parquet(write_table(_signed_sums(amounts, before("amounts"), ["Region", "Amount"], ["Rows"]), f"{table}/amounts/run={run}"))
    write_table(exact_quartiles(counts, "Region", "Amount", weight="Rows")["discrete"], f"{table}/quartiles/run={run}")
    blocks = state.blocks | dict.fromkeys(changed, run)
    spark.createDataFrame([(day, run, blocks)], _LOG).coalesce(1).write.mode("append").parquet(f"{table}/log")


def append_deliveries(spark: SparkSession, transactions: DataFrame, customers: DataFrame, table: str, through_day: dt.date, block_size: int = BLOCK_SIZE) -> bool:
    """Take in the rows loaded after the last run, up to and including the UTC day ``through_day``.

    Afterwards the table holds one row for each transaction delivered so far that has a
    customer number: its latest version.  Returns False and changes nothing if that day is
    already taken in.  ``block_size`` must stay the same for a table.
    """
    state = table_state(spark, table)
    if state.day is not None and through_day <= state.day:
        return False
    new = transactions.where(F.col("LoadedAt") < utc_midnight(through_day + dt.timedelta(days=1)))
    if state.day is not None:
        new = new.where(F.col("LoadedAt") >= utc_midnight(state.day + dt.timedelta(days=1)))
    run = through_day.isoformat()
    valid = split_schema_violations(new)[1]
    # With customers joined first, one shuffle settles the versions and brings them into stored order.
    latest = latest_versions(enrich_transactions(valid, unique_customers(customers)), ranged=True)
    delivered = clean_joined(latest, valid)
    if not state.blocks:
        _write_rows(delivered, table, run, block_size)
        added = spark.read.schema(delivered.schema).parquet(f"{table}/rows/run={run}")
        changed = {r[0] for r in added.select(_block(block_size)).distinct().collect()}
        _publish(spark, table, state, through_day, run, added, added.limit(0), changed)
        return True
    work = fresh_dir(spark, "deliveries")
    try:
        added = spark.read.parquet(write_table(delivered, work))
        changed = {r[0] for r in added.select(_block(block_size)).distinct().collect()}
        old = _stored_rows(spark, table, {b: state.blocks[b] for b in changed & state.blocks.keys()}, added.schema)
        # Stored rows were loaded on earlier days, so the latest version is always a new one.
        merged = latest_versions(old.unionByName(added).drop(*_CLEANED), ranged=True)
        _write_rows(clean_transactions(merged).select(*added.columns), table, run, block_size)
        removed = old.join(added.select("TransactionID"), "TransactionID", "left_semi")
        _publish(spark, table, state, through_day, run, added, removed, changed)
    finally:
        discard_dir(spark, work)
    return True


def read_outliers(spark: SparkSession, table: str) -> DataFrame:
    """The stored transactions with the quartiles and flags of the last run."""
    state = table_state(spark, table)
    return attach_fences(_stored_rows(spark, table, state.blocks), spark.read.parquet(f"{table}/quartiles/run={state.run}"), sort=False)


def read_monthly(spark: SparkSession, table: str) -> DataFrame:
    """The stored monthly totals in the layout of ``monthly_region``."""
    sums = spark.read.parquet(f"{table}/monthly/run={table_state(spark, table).run}")
    total = F.when(F.col("Amounts") > 0, F.col("Cents").cast("double") / 100.0)
    return sums.select(
        *MONTHLY_KEYS, "NumTrans", total.alias("TotalAmt"), money_mean(F.col("Cents"), F.col("Amounts")).alias("AvgAmt"), "NumNegatives",
    ).orderBy(*[F.col(k).asc_nulls_first() for k in MONTHLY_KEYS])


_CUSTOMER = ["Name", "Region", "SignupDate"]


def _changed_customers(stored: DataFrame, customers: DataFrame) -> DataFrame:
    """Customers of stored transactions whose values differ from those in ``customers``, with the new ones."""
    held = stored.select("CustomerID", *[F.col(c).alias(f"Old{c}") for c in _CUSTOMER]).distinct()
    new = enrich_transactions(held, unique_customers(customers), keys_to_salt=[])
    return new.where(_differs("")).select("CustomerID", *[F.col(c).alias(f"New{c}") for c in _CUSTOMER]).distinct()


def _differs(prefix: str) -> Column:
    return ~F.struct(*[f"Old{c}" for c in _CUSTOMER]).eqNullSafe(F.struct(*[f"{prefix}{c}" for c in _CUSTOMER]))


def refresh_customers(spark: SparkSession, customers: DataFrame, table: str, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Bring the stored transactions in line with a new customer file; returns what was corrected.

    One row per stored transaction whose Name, Region or SignupDate changes, with the old and
    the new values.  Only blocks with such rows are written again; monthly totals and
    quartiles follow by the difference.  The same file again changes nothing.

    Transactions are joined to the changed customers only.  While these are few enough to
    broadcast, no transaction is shuffled.
    """
    state = table_state(spark, table)
    stored = _stored_rows(spark, table, state.blocks)
    number = int(state.run.partition("-customers-")[2] or 0) + 1
    run = f"{state.day.isoformat()}-customers-{number:04d}"
    work = fresh_dir(spark, "changed-customers")
    try:
        news = spark.read.parquet(write_table(_changed_customers(stored, customers), work)).withColumn("IsNew", F.lit(True))
        old = stored.select("TransactionID", "CustomerID", "YearMonth", "Amount", *[F.col(c).alias(f"Old{c}") for c in _CUSTOMER])
        found = left_join_dimension(old, news, "CustomerID", key_source=stored).where(F.col("IsNew") & _differs("New"))
        values = [f"{age}{c}" for c in _CUSTOMER for age in ("Old", "New")]
        corrections = spark.read.parquet(write_table(
            found.select("TransactionID", "CustomerID", *values, "YearMonth", "Amount"), f"{table}/corrections/run={run}"))
        changed = {r[0] for r in corrections.select(_block(block_size)).distinct().collect()}
        if changed:
            rows = _stored_rows(spark, table, {b: state.blocks[b] for b in changed})
            joined = left_join_dimension(rows.drop(*_CLEANED), news, "CustomerID", key_source=rows)
            current = joined.withColumns({c: F.when(F.col("IsNew"), F.col(f"New{c}")).otherwise(F.col(c)) for c in _CUSTOMER})
            current = current.select(*[c for c in rows.columns if c not in _CLEANED])
            if news.count() > DEFAULT_BROADCAST_MAX_ROWS:
                current = current.repartitionByRange("TransactionID")  # the join has moved the rows
            _write_rows(clean_transactions(current).select(*rows.columns), table, run, block_size)
            added, removed = (corrections.withColumn("Region", F.col(f"{age}Region")) for age in ("New", "Old"))
            _publish(spark, table, state, state.day, run, added, removed, changed)
    finally:
        discard_dir(spark, work)
    return corrections.select("TransactionID", "CustomerID", *values)
