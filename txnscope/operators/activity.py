"""Which customers drive a region's figures, and how signup cohorts behave over time.

Both start from settled transactions: one row per transaction, with at most one
customer row each.  Rows are first summed per customer, with a partial step on
each task, so neither a large account nor a large region lands whole on one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnscope.functions import money_cents, year_month
from txnscope.operators.joins import materialize


def region_top_customers(settled: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` customers with the largest total per region, and their share of the region's total.

    Ties go to the smaller CustomerID.  Customers without any amount are not ranked.
    The share is null when the region's amounts add up to 0; since amounts keep their
    sign, it can be negative or above 1.
    """
    cents = money_cents("Amount")
    customers, _ = materialize(settled.groupBy("Region", "CustomerID").agg(
        F.max("Name").alias("Name"), F.count(F.lit(1)).alias("NumTrans"), F.sum(cents).alias("cents"),
    ).where(F.col("cents").isNotNull()))
    regions = customers.groupBy("Region").agg(F.sum("cents").alias("all_cents"))
    # Tasks keep only their own n best rows of a region before these are sent to be ranked.
    largest = Window.partitionBy("Region").orderBy(F.desc("cents"), "CustomerID")
    top = customers.withColumn("position", F.row_number().over(largest)).where(F.col("position") <= n)
    return top.join(regions, "Region").select(
        "Region", "position", "CustomerID", "Name", "NumTrans", (F.col("cents") / 100.0).alias("TotalAmt"),
        F.when(F.col("all_cents") != 0, F.col("cents") / F.col("all_cents")).alias("RegionShare"),
    ).orderBy("Region", "position")


def _months(date: str) -> Column:
    return F.year(date) * 12 + F.month(date)


def signup_cohort_activity(settled: DataFrame, customers: DataFrame) -> DataFrame:
    """Active customers, rows and amounts per signup month and months since, negative before signup.

    ``customers`` holds one row per customer and gives the size of each cohort.
    """
    dated = settled.where(F.col("SignupDate").isNotNull() & F.col("TranDate").isNotNull())
    per_customer = dated.groupBy(
        year_month("SignupDate").alias("SignupMonth"), (_months("TranDate") - _months("SignupDate")).alias("MonthsSince"), "CustomerID",
    ).agg(F.count(F.lit(1)).alias("rows"), F.sum(money_cents("Amount")).alias("cents"))
    activity = per_customer.groupBy("SignupMonth", "MonthsSince").agg(
        F.count(F.lit(1)).alias("ActiveCustomers"), F.sum("rows").alias("NumTrans"), (F.sum("cents") / 100.0).alias("TotalAmt"),
    )
    sizes = customers.groupBy(year_month("SignupDate").alias("SignupMonth")).agg(F.count(F.lit(1)).alias("CohortSize"))
    return activity.join(sizes, "SignupMonth").select(
        "SignupMonth", "MonthsSince", "CohortSize", "ActiveCustomers",
        (F.col("ActiveCustomers") / F.col("CohortSize")).alias("ActiveShare"), "NumTrans", "TotalAmt",
    ).orderBy("SignupMonth", "MonthsSince")
