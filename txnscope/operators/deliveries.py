"""What each delivery of transactions changed: restated totals and daily data quality.

A transaction can be delivered again, as a copy or as a newer version.  Both jobs
bring the deliveries of one transaction together with a single shuffle by its number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnscope.functions import money_cents, normalize_status, utc_date
from txnscope.operators.clean import clean_joined
from txnscope.operators.enrich import enrich_transactions
from txnscope.operators.joins import left_join_dimension
from txnscope.operators.summaries import MONTHLY_KEYS


def version_changes(transactions: DataFrame) -> DataFrame:
    """Each month's deliveries as signed rows: the newest version counts 1, the one it replaces -1.

    Adds ``LoadMonth`` and ``sign``.  Of several versions in one month only the last
    counts.  The signs of a transaction add up to 1 at any time.
    """
    columns = transactions.columns
    month = F.date_format(utc_date("LoadedAt"), "yyyyMM").alias("LoadMonth")
    last = transactions.repartition("TransactionID").groupBy("TransactionID", month).agg(
        F.max_by(F.struct(*columns), "LoadedAt").alias("new"))
    paired = last.withColumn("old", F.lag("new").over(Window.partitionBy("TransactionID").orderBy("LoadMonth")))
    signed = lambda row, sign: F.struct(F.col(row).alias("row"), F.lit(sign).alias("sign"))
    both = F.when(F.col("old").isNull(), F.array(signed("new", 1))).otherwise(F.array(signed("new", 1), signed("old", -1)))
    return paired.select("LoadMonth", F.inline(both)).select("row.*", "LoadMonth", "sign")


def monthly_restatements(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    """How each month of deliveries changed the rows, amount and refunds reported per region and month.

    Changes that cancel out are left out.  Summed over LoadMonth they give the totals
    over the latest versions.  ``Restated`` marks changes to a month that was over.
    """
    used = transactions.select("TransactionID", "CustomerID", "TranDate", "Amount", "Status", "LoadedAt")
    changed = version_changes(used)
    changes = clean_joined(enrich_transactions(changed, customers, key_source=used), changed)
    sign, refunded = F.col("sign"), F.col("Status_clean") == "Refunded"
    sums = changes.groupBy(*MONTHLY_KEYS, "LoadMonth").agg(
        F.sum(sign).alias("NumTransChange"),
        F.coalesce(F.sum(sign * money_cents("Amount")), F.lit(0)).alias("cents"),
        F.sum(F.when(refunded, sign).otherwise(0)).alias("RefundedChange"),
    )
    return sums.where("NumTransChange != 0 or cents != 0 or RefundedChange != 0").select(
        *MONTHLY_KEYS, "LoadMonth", "NumTransChange", (F.col("cents") / 100.0).alias("AmountChange"), "RefundedChange",
        (F.col("LoadMonth") > F.col("YearMonth")).alias("Restated"),
    ).orderBy(*[F.col(k).asc_nulls_first() for k in (*MONTHLY_KEYS, "LoadMonth")])


def daily_load_quality(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    """Rows, copies, newer versions and faulty values per UTC day of delivery.

    A version is a delivery whose transaction arrived before, on any day.  Faults are
    counted over all rows, copies included.
    """
    known = customers.select("CustomerID").distinct().withColumn("known", F.lit(True))
    rows = left_join_dimension(transactions.select("TransactionID", "LoadedAt", "CustomerID", "Status", "Amount", "TranDate"), known, "CustomerID")
    faults = {
        "NumUnknownStatus": normalize_status("Status") == "Unknown", "NumNullAmount": F.col("Amount").isNull(),
        "NumNullDate": F.col("TranDate").isNull(), "NumOrphans": F.col("known").isNull(),
    }
    deliveries = rows.repartition("TransactionID").groupBy("TransactionID", "LoadedAt").agg(
        F.count(F.lit(1)).alias("rows"), *[F.count_if(fault).alias(name) for name, fault in faults.items()])
    first = F.min("LoadedAt").over(Window.partitionBy("TransactionID"))
    return deliveries.withColumn("first", first).groupBy(utc_date("LoadedAt").alias("LoadDate")).agg(
        F.sum("rows").alias("NumRows"), F.sum(F.col("rows") - 1).alias("NumCopies"),
        F.count_if(F.col("LoadedAt") > F.col("first")).alias("NumVersions"),
        *[F.sum(name).alias(name) for name in faults],
    ).orderBy("LoadDate")
