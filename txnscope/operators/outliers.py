"""Per-group interquartile-range outlier flags."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnscope.functions import classify_fences
from txnscope.operators.joins import broadcast_if_small
from txnscope.operators.quantiles import group_quartiles

# Statistics tables hold one row per group; broadcast them while at most
# this many rows, else join by shuffle.
STATS_BROADCAST_ROWS = 1_000_000


def outlier_order(df: DataFrame, group: str = "Region", value: str = "Amount") -> list:
    """Output order: group, value descending with nulls last, then the row keys."""
    order = [F.col(group).asc_nulls_first(), F.col(value).desc_nulls_last()]
    order += [F.col(c).asc_nulls_first() for c in ("TransactionID", "LoadedAt") if c in df.columns]
    return order


def attach_fences(
    enriched: DataFrame,
    stats: DataFrame,
    group: str = "Region",
    value: str = "Amount",
    multiplier: float = 1.5,
    sort: bool = True,
) -> DataFrame:
    """Join each row to its group's Q1, Q3 and IQR and add OutlierFlag.

    The statistics table has one row per group; it is broadcast after its
    size is checked, so the row table is never shuffled for the join.  Rows
    of a group missing from the statistics get null quartiles and 'Normal'.
    """
    small = broadcast_if_small(stats.select(group, "Q1", "Q3", "IQR"), STATS_BROADCAST_ROWS)
    joined = enriched.join(small, on=group, how="left")
    out = joined.select(*[F.col(c) for c in enriched.columns], "Q1", "Q3", "IQR")
    # The flag follows from the other columns, so the sort does not carry it.
    rows = out.orderBy(*outlier_order(out, group, value)) if sort else out
    return rows.withColumn("OutlierFlag", classify_fences(value, "Q1", "Q3", "IQR", multiplier))


def flag_outliers(
    enriched: DataFrame,
    method: str = "approx",
    group: str = "Region",
    value: str = "Amount",
    accuracy: int = 10000,
    multiplier: float = 1.5,
    sort: bool = True,
) -> DataFrame:
    """Flag rows outside their group's fences Q1 - 1.5*IQR and Q3 + 1.5*IQR.

    ``method`` picks the quartile definition: ``approx`` (sketch, default),
    ``discrete``, ``linear`` or ``averaged`` (exact).
    """
    stats = group_quartiles(enriched, group, value, method=method, accuracy=accuracy)
    return attach_fences(enriched, stats, group, value, multiplier, sort)
