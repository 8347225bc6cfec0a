"""Grouped summaries: monthly totals, flag counts, cross-tabs and pivots.

Every aggregate here is a hash aggregate with a partial step before the
shuffle, so a key holding a large share of the rows is combined map-side and
never lands whole on one task.  Money is summed as 64-bit cents, which is
exact and independent of partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnscope.functions import legacy_date, money_cents, money_mean, normalize_status, utc_date
from txnscope.schemas import FLAGS

MONTHLY_KEYS = ["Region", "YearMonth"]
PAYMENT_METHODS = ("Card", "ACH", "Check", "Cash")


def _money_parts(amount: str = "Amount") -> list:
    """Partial aggregates from which sum and mean of an amount are exact."""
    return [
        F.sum(money_cents(amount)).alias("__cents"),
        F.count(money_cents(amount)).alias("__amounts"),
    ]


def _money_results(total: str, mean: str) -> list:
    return [
        (F.col("__cents").cast("double") / F.lit(100.0)).alias(total),
        money_mean(F.col("__cents"), F.col("__amounts")).alias(mean),
    ]


def monthly_region(enriched: DataFrame, keys: list[str] | None = None, sort: bool = True) -> DataFrame:
    """Row count, total, mean and count of negatives per region and month.

    NumTrans counts all rows (null amounts and repeats included); TotalAmt and
    AvgAmt cover finite amounts, each rounded to cents, and are null when there are none.  Rows are
    ordered by Region, then YearMonth with nulls first.
    """
    keys = keys or MONTHLY_KEYS
    agg = enriched.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("NumTrans"),
        *_money_parts(),
        F.count_if(F.col("Amount") < 0).alias("NumNegatives"),
    )
    out = agg.select(
        *keys, "NumTrans", *_money_results("TotalAmt", "AvgAmt"), "NumNegatives",
    )
    return out.orderBy(*[F.col(k).asc_nulls_first() for k in keys]) if sort else out


def outlier_summary(flagged: DataFrame) -> DataFrame:
    """Per Region and OutlierFlag: n, mean, sum, min and max of Amount."""
    agg = flagged.groupBy("Region", "OutlierFlag").agg(
        F.count(F.lit(1)).alias("n"),
        *_money_parts(),
        F.min("Amount").alias("min"),
        F.max("Amount").alias("max"),
    )
    out = agg.select(
        "Region", "OutlierFlag", "n",
        money_mean(F.col("__cents"), F.col("__amounts")).alias("mean"),
        (F.col("__cents").cast("double") / F.lit(100.0)).alias("sum"),
        "min", "max",
    )
    return out.orderBy("Region", "OutlierFlag")


def flag_distribution(flagged: DataFrame) -> DataFrame:
    """Rows per OutlierFlag, most frequent first, ties by flag."""
    return (
        flagged.groupBy("OutlierFlag").agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.col("count").desc(), F.col("OutlierFlag").asc())
    )


def region_flag_crosstab(flagged: DataFrame, flags: list[str] | None = None) -> DataFrame:
    """One row per Region with a row count per flag; an empty cell is 0."""
    flags = flags or FLAGS
    cells = [F.count_if(F.col("OutlierFlag") == F.lit(f)).alias(f) for f in flags]
    return flagged.groupBy("Region").agg(*cells).orderBy("Region")


def monthly_pivot(
    monthly: DataFrame,
    regions: list[str] | None = None,
    rows: str = "YearMonth",
    column: str = "Region",
    value: str = "TotalAmt",
) -> DataFrame:
    """Wide table: one row per month, one column per listed region.

    A cell holds the value of the row whose region equals the column name
    exactly; it is null when there is none.  Other region spellings are not
    shown.  The pivot values are given, so Spark needs no extra pass to find
    them.
    """
    regions = regions or ["North", "South", "East", "West", "Unknown"]
    wide = monthly.groupBy(rows).pivot(column, regions).agg(F.first(value))
    return wide.select(rows, *[F.col(r).cast("double").alias(r) for r in regions]).orderBy(
        F.col(rows).asc_nulls_first()
    )


def monthly_outlier_counts(flagged: DataFrame) -> DataFrame:
    """Per Region and month: rows, rows flagged High and rows flagged Low."""
    return (
        flagged.groupBy("Region", "YearMonth").agg(
            F.count(F.lit(1)).alias("NumTrans"),
            F.count_if(F.col("OutlierFlag") == "High").alias("NumHigh"),
            F.count_if(F.col("OutlierFlag") == "Low").alias("NumLow"),
        )
        .orderBy(F.col("Region").asc_nulls_first(), F.col("YearMonth").asc_nulls_first())
    )


def distinct_values(df: DataFrame, column: str, count_name: str = "rows") -> DataFrame:
    """Each distinct value of ``column`` exactly as stored, with its row count."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias(count_name)).orderBy(F.col(column).asc_nulls_first())


def status_values(tx: DataFrame) -> DataFrame:
    """Each raw Status spelling, its standardised value and its row count."""
    return (
        tx.groupBy("Status").agg(F.count(F.lit(1)).alias("rows"))
        .select("Status", normalize_status("Status").alias("Status_clean"), "rows")
        .orderBy(F.col("rows").desc(), F.col("Status").asc_nulls_first())
    )


def payment_method_values(tx: DataFrame) -> DataFrame:
    """Each raw PaymentMethod spelling, its standardised value and its row count.

    Only the exact spellings of ``PAYMENT_METHODS`` are kept; all others are 'Unknown'.
    """
    method = F.col("PaymentMethod")
    return (
        tx.groupBy(method).agg(F.count(F.lit(1)).alias("rows"))
        .select(method, F.when(method.isin(*PAYMENT_METHODS), method).otherwise("Unknown").alias("PaymentMethod_clean"), "rows")
        .orderBy(F.col("rows").desc(), method.asc_nulls_first())
    )


def legacy_dates(tx: DataFrame) -> DataFrame:
    """TransactionID, TranDate and the date as legacy text such as '01JAN2024'."""
    return tx.select("TransactionID", "TranDate", legacy_date("TranDate").alias("TranDateText"))


# Arrival delays, in days after the business date, that load_lag_profile counts up to.
LAG_LIMITS = (1, 7, 30, 150)


def load_lag_profile(tx: DataFrame, limits: tuple[int, ...] = LAG_LIMITS) -> DataFrame:
    """Per UTC load month: rows, and how many arrived within each delay.

    The delay is the load date (UTC) minus TranDate, in days.  within_<d>d
    counts rows with a delay of at most d days; rows without a TranDate are
    counted in no_date.  This shows which late-row threshold or stream
    watermark would keep which share of the rows.
    """
    lag = F.datediff(utc_date("LoadedAt"), F.col("TranDate"))
    within = [F.count_if(lag <= F.lit(d)).alias(f"within_{d}d") for d in limits]
    return (
        tx.groupBy(F.date_format(utc_date("LoadedAt"), "yyyyMM").alias("LoadMonth"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            *within,
            F.count_if(F.col("TranDate").isNull()).alias("no_date"),
            F.max(lag).cast("int").alias("max_days_late"),
        )
        .orderBy(F.col("LoadMonth").asc_nulls_first())
    )


def customer_monthly_totals(clean: DataFrame) -> DataFrame:
    """Per CustomerID and month: rows, total of non-null amounts, and rows
    whose cleaned status is 'Refunded'.

    Input: cleaned transactions (usually their latest versions).  The key
    is the customer, so one account can hold a large share of the rows; the
    partial aggregate combines them on each task before the shuffle.
    """
    agg = clean.groupBy("CustomerID", "YearMonth").agg(
        F.count(F.lit(1)).alias("NumTrans"),
        *_money_parts(),
        F.count_if(F.col("Status_clean") == "Refunded").alias("NumRefunded"),
    )
    return agg.select(
        "CustomerID", "YearMonth", "NumTrans",
        (F.col("__cents").cast("double") / F.lit(100.0)).alias("TotalAmt"),
        "NumRefunded",
    ).orderBy(F.col("CustomerID").asc_nulls_first(), F.col("YearMonth").asc_nulls_first())


def refund_share(enriched: DataFrame) -> DataFrame:
    """Refunded rows and amounts per region and month, and their share of all.

    Shares are fractions.  Amounts keep their sign, so the share of the amount
    can be negative or above 1; it is null when the total is null or 0.
    """
    refunded, cents = F.col("Status_clean") == "Refunded", money_cents("Amount")
    agg = enriched.groupBy(*MONTHLY_KEYS).agg(
        F.count(F.lit(1)).alias("NumTrans"),
        F.count_if(refunded).alias("NumRefunded"),
        F.sum(cents).alias("__cents"),
        F.coalesce(F.sum(F.when(refunded, cents)), F.lit(0)).alias("__refunded"),
    )
    return agg.select(
        *MONTHLY_KEYS, "NumTrans", "NumRefunded",
        (F.col("__cents") / 100.0).alias("TotalAmt"),
        (F.col("__refunded") / 100.0).alias("RefundedAmt"),
        (F.col("NumRefunded") / F.col("NumTrans")).alias("RefundedRowShare"),
        F.when(F.col("__cents") != 0, F.col("__refunded") / F.col("__cents")).alias("RefundedAmtShare"),
    ).orderBy(*[F.col(k).asc_nulls_first() for k in MONTHLY_KEYS])


def region_growth(monthly: DataFrame) -> DataFrame:
    """Each region's monthly total beside the month before, the same month a year earlier and the year to date.

    ``monthly`` is the table of :func:`monthly_region`; rows without a month are
    left out.  A month without a row or total gives null, never another month's value.
    """
    year, month = F.substring("YearMonth", 1, 4).cast("int"), F.substring("YearMonth", 5, 2).cast("int")
    dated = monthly.where(F.col("YearMonth").isNotNull()).select(
        *MONTHLY_KEYS, "TotalAmt", money_cents("TotalAmt").alias("__cents"),
        year.alias("__year"), (year * 12 + month).alias("__month"),
    )
    in_order = Window.partitionBy("Region").orderBy("__month")
    this_year = Window.partitionBy("Region", "__year").orderBy("__month")
    earlier = lambda months: F.max("__cents").over(in_order.rangeBetween(-months, -months))
    compared = dated.withColumns({
        "__before": earlier(1), "__year_before": earlier(12), "__to_date": F.sum("__cents").over(this_year),
    })
    money = lambda cents, name: (cents / 100.0).alias(name)
    return compared.select(
        *MONTHLY_KEYS, "TotalAmt",
        money(F.col("__before"), "PrevMonthAmt"), money(F.col("__cents") - F.col("__before"), "MonthChange"),
        money(F.col("__year_before"), "PrevYearAmt"), money(F.col("__cents") - F.col("__year_before"), "YearChange"),
        money(F.col("__to_date"), "YearToDateAmt"),
    ).orderBy(*MONTHLY_KEYS)
