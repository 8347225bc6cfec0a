"""Cleaning, de-duplication and schema screening of transaction rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnscope.functions import negative_flag, normalize_status, year_month


def clean_transactions(tx: DataFrame) -> DataFrame:
    """Append Status_clean, NegativeFlag and YearMonth; keep every row and column.

    A single projection: Catalyst fuses it into the scan's code-generated
    stage, so cleaning costs no extra pass.
    """
    return tx.withColumns({
        "Status_clean": normalize_status("Status"),
        "NegativeFlag": negative_flag("Amount"),
        "YearMonth": year_month("TranDate"),
    })


def clean_joined(joined: DataFrame, tx: DataFrame) -> DataFrame:
    """Clean rows of ``tx`` that other columns were joined to already.

    Gives the columns in the order of cleaning first and joining then.  The cleaned
    columns follow from stored ones, so adding them after a shuffle keeps it narrow.
    """
    clean = clean_transactions(joined)
    added = [c for c in clean.columns if c not in joined.columns]
    return clean.select(*tx.columns, *added, *[c for c in joined.columns if c not in tx.columns])


def latest_versions(tx: DataFrame, key: str = "TransactionID", version: str = "LoadedAt", ranged: bool = False) -> DataFrame:
    """One row per ``key``: the row with the greatest ``version``.

    Rows equal in key and version are identical copies, so the choice is
    fixed.  Few keys repeat, so rows are shuffled by key once and aggregated
    after that, with one sort instead of one on each side of the shuffle.
    Each column is picked by itself, so columns that a later step does not use are
    never shuffled.  ``ranged`` leaves each task a range of keys
    instead, with whole rows, for tables stored in that order.
    """
    others = [c for c in tx.columns if c != key]
    if ranged:
        rows = tx.repartitionByRange(key).groupBy(key).agg(F.max_by(F.struct(*others), version).alias("row"))
        return rows.select(*[key if c == key else F.col("row")[c].alias(c) for c in tx.columns])
    latest = tx.repartition(key).groupBy(key).agg(*[F.max_by(c, version).alias(c) for c in others])
    return latest.select(*tx.columns)


def schema_violation_reason(key_columns: tuple[str, ...] = ("TransactionID", "CustomerID")):
    """Why a row breaks the declared non-null keys: the first null key, in order."""
    reason = None
    for c in key_columns:
        cond = F.col(c).isNull()
        label = F.lit(f"null {c}")
        reason = F.when(cond, label) if reason is None else reason.when(cond, label)
    return reason


def split_schema_violations(
    tx: DataFrame, key_columns: tuple[str, ...] = ("TransactionID", "CustomerID")
) -> tuple[DataFrame, DataFrame]:
    """(violations with a ``reason`` column, the remaining rows unchanged).

    The two sets are disjoint and together are exactly the input.
    """
    reason = schema_violation_reason(key_columns)
    tagged = tx.withColumn("reason", reason)
    violations = tagged.where(F.col("reason").isNotNull())
    valid = tagged.where(F.col("reason").isNull()).drop("reason")
    return violations, valid


def unique_customers(customers: DataFrame) -> DataFrame:
    """One stored row per CustomerID: the latest signup, then the greatest name, then region.

    Null ranks lowest.  Joining the result never multiplies transactions.
    """
    best = customers.groupBy("CustomerID").agg(F.max(F.struct("SignupDate", "Name", "Region")).alias("row"))
    return best.select("CustomerID", "row.Name", "row.Region", "row.SignupDate")
