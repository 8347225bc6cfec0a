"""Seeded, distributed generation of customer and transaction tables.

Every random draw is a pure function of (seed, field, row id): the first 32
bits of ``md5("seed:field:id")`` scaled to [0, 1).  Rows are therefore the
same under any partitioning and on any retry, and generation runs on the
executors from ``spark.range`` with no driver-side loop.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnscope import schemas

# Category values the generators draw from uniformly.
REGIONS = ["North", "South", "East", "West"]
PAYMENT_METHODS = ["Card", "ACH", "Check", "Cash"]

FIRST_CUSTOMER_ID = 1000


def uniform(seed: int, field: str, row_id: Column) -> Column:
    """A draw in [0, 1) from the first 32 bits of md5(seed:field:id)."""
    key = F.concat_ws(":", F.lit(str(seed)), F.lit(field), row_id.cast("string"))
    bits = F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("double")
    return bits / F.lit(float(2 ** 32))


def normal(seed: int, field: str, row_id: Column, mean: float, sd: float) -> Column:
    """A normal draw by the Box-Muller transform of two uniform draws."""
    u1 = F.lit(1.0) - uniform(seed, f"{field}.r", row_id)  # in (0, 1], so log is finite
    u2 = uniform(seed, f"{field}.a", row_id)
    z = F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)
    return F.lit(mean) + F.lit(sd) * z


def pick(values: list[str], u: Column) -> Column:
    """One of ``values`` chosen uniformly by a draw in [0, 1)."""
    idx = (F.floor(u * F.lit(len(values))) + 1).cast("int")
    return F.element_at(F.array(*[F.lit(v) for v in values]), idx)


def generate_customers(
    spark: SparkSession,
    seed: int = 12345,
    n_customers: int = 20,
    as_of: dt.date | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Customers 1000 upward named 'Cust_<id>', with a uniform region and a
    signup date 0 to 1,095 days before ``as_of`` (default today)."""
    as_of = as_of or dt.date.today()
    ids = spark.range(0, n_customers, 1, partitions) if partitions else spark.range(0, n_customers)
    rid = F.col("id")
    return ids.select(
        (rid + FIRST_CUSTOMER_ID).cast("long").alias("CustomerID"),
        F.format_string("Cust_%4d", (rid + FIRST_CUSTOMER_ID).cast("int")).alias("Name"),
        pick(REGIONS, uniform(seed, "region", rid)).alias("Region"),
        F.date_sub(F.lit(as_of), F.floor(uniform(seed, "signup", rid) * 1096).cast("int")).alias("SignupDate"),
    )


def generate_transactions(
    spark: SparkSession,
    seed: int = 98765,
    n_transactions: int = 600,
    n_customers: int = 20,
    as_of: dt.date | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Transactions 1 upward over customers 1000 to 1000 + n_customers - 1.

    Dates are 0 to 730 days before ``as_of``; amounts are Normal(200, 600)
    rounded to cents and ten times larger with probability 0.01; payment
    methods are uniform; statuses are 2% empty, 88% 'Completed' and 10%
    'Refunded'.  LoadedAt falls within a day and a half after the date.
    """
    as_of = as_of or dt.date.today()
    ids = spark.range(0, n_transactions, 1, partitions) if partitions else spark.range(0, n_transactions)
    rid = F.col("id")
    amount = F.round(normal(seed, "amount", rid, 200.0, 600.0), 2)
    amount = F.when(uniform(seed, "spike", rid) < 0.01, F.round(amount * 10, 2)).otherwise(amount)
    status_u = uniform(seed, "status", rid)
    status = F.when(status_u < 0.02, F.lit("")).when(status_u < 0.90, F.lit("Completed")).otherwise(F.lit("Refunded"))
    tran_date = F.date_sub(F.lit(as_of), F.floor(uniform(seed, "date", rid) * 731).cast("int"))
    delay_seconds = F.floor(uniform(seed, "loaded", rid) * 36 * 3600).cast("long")
    loaded = F.timestamp_seconds(F.unix_timestamp(tran_date.cast("timestamp")) + delay_seconds)
    return ids.select(
        (rid + 1).cast("long").alias("TransactionID"),
        (F.lit(FIRST_CUSTOMER_ID) + F.floor(uniform(seed, "customer", rid) * n_customers)).cast("long").alias("CustomerID"),
        tran_date.alias("TranDate"),
        amount.cast("double").alias("Amount"),
        pick(PAYMENT_METHODS, uniform(seed, "method", rid)).alias("PaymentMethod"),
        status.alias("Status"),
        loaded.alias("LoadedAt"),
    ).select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.TRANSACTIONS.fields])
