"""Scalar Column expressions of the transaction job.

Each helper returns a Column built from Spark's built-in functions, so it runs
inside whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from txnscope.schemas import ALLOWED_STATUS, UNKNOWN_NAME_PREFIX, UNKNOWN_REGION, UNKNOWN_STATUS


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_status(status: str | Column = "Status") -> Column:
    """Keep exactly 'Completed' and 'Refunded'; anything else is 'Unknown'.

    Matching is case-sensitive and untrimmed, so 'completed', ' Completed',
    the empty string and null all become 'Unknown'.
    """
    s = _col(status)
    return F.when(s.isin(*ALLOWED_STATUS), s).otherwise(F.lit(UNKNOWN_STATUS))


def negative_flag(amount: str | Column = "Amount") -> Column:
    """1 when the amount is below zero, else 0 (null and 0 give 0)."""
    return F.when(_col(amount) < 0, F.lit(1)).otherwise(F.lit(0))


def year_month(date: str | Column = "TranDate") -> Column:
    """Six-character month label such as '202401'; null for a null date."""
    return F.date_format(_col(date), "yyyyMM")


def fill_unknown_name(name: str | Column = "Name", key: str | Column = "CustomerID") -> Column:
    """A null name becomes 'Unknown_<key>'; it stays null when the key is null."""
    return F.coalesce(_col(name), F.concat(F.lit(UNKNOWN_NAME_PREFIX), _col(key).cast("string")))


def fill_unknown_region(region: str | Column = "Region") -> Column:
    """A null region becomes 'Unknown'; other values are kept as stored."""
    return F.coalesce(_col(region), F.lit(UNKNOWN_REGION))


def classify_fences(
    amount: str | Column = "Amount",
    q1: str | Column = "Q1",
    q3: str | Column = "Q3",
    iqr: str | Column = "IQR",
    multiplier: float = 1.5,
) -> Column:
    """'High' above Q3 + k*IQR, 'Low' below Q1 - k*IQR, else 'Normal'.

    Both tests are strict, so a value on a fence is 'Normal'; a null amount or
    null quartiles compare as unknown and also give 'Normal'.
    """
    x = _col(amount)
    high = _col(q3) + F.lit(multiplier) * _col(iqr)
    low = _col(q1) - F.lit(multiplier) * _col(iqr)
    return F.when(x > high, F.lit("High")).when(x < low, F.lit("Low")).otherwise(F.lit("Normal"))


def same_region(region: str | Column, requested: str | Column) -> Column:
    """Region names equal after upper-casing both, without trimming."""
    return F.upper(_col(region)) == F.upper(_col(requested))


def legacy_date(date: str | Column = "TranDate") -> Column:
    """Dates in the legacy style '01JAN2024': day, upper-case month, year."""
    return F.upper(F.date_format(_col(date), "ddMMMyyyy"))


def money_cents(amount: str | Column = "Amount", scale: int = 2) -> Column:
    """The amount rounded to a whole number of cents (64-bit), null when not finite.

    Summing integers is exact and associative, so totals do not depend on the
    order in which partitions are merged, unlike a sum of doubles.
    """
    return F.round(_col(amount) * F.lit(10 ** scale)).try_cast("long")


def money_mean(cents_sum: Column, count: Column, scale: int = 2) -> Column:
    """Mean amount from an exact cents total and a count of the amounts in it."""
    return F.when(count > 0, cents_sum.cast("double") / (count.cast("double") * F.lit(float(10 ** scale))))


def utc_date(ts: str | Column = "LoadedAt") -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone.

    Computed from microseconds since the epoch, so a load day means the same
    on every cluster.
    """
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(micros_per_day)).cast("int"))
