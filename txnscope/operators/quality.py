"""Data quality checks, input profiles and reconciliation of two outputs.

Checks are computed as one aggregate per table and returned as a table of
(check, observed, passed) rows; nothing is asserted on the driver, so a run
can record failures instead of stopping at the first.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnscope.functions import classify_fences, money_cents
from txnscope.operators.joins import broadcast_if_small, materialize_small
from txnscope.operators.quantiles import TARGET_BROADCAST_ROWS, exact_quartiles
from txnscope.schemas import FLAGS


def duplicate_key_count(customers: DataFrame, key: str = "CustomerID") -> DataFrame:
    """One row, one column ``dups``: key values stored more than once."""
    return (
        customers.groupBy(key).agg(F.count(F.lit(1)).alias("__c"))
        .agg(F.count_if(F.col("__c") > 1).alias("dups"))
    )


def _check_rows(row_df: DataFrame, checks: list[tuple[str, Column, Column]]) -> DataFrame:
    """Turn a one-row aggregate into (check, observed, passed) rows."""
    return row_df.select(
        F.explode(F.array(*[
            F.struct(F.lit(name).alias("check"), observed.cast("long").alias("observed"), passed.alias("passed"))
            for name, observed, passed in checks
        ])).alias("c")
    ).select("c.check", "c.observed", "c.passed")


def quality_checks(
    transactions: DataFrame,
    customers: DataFrame,
    clean: DataFrame,
    enriched: DataFrame,
    monthly: DataFrame,
    flagged: DataFrame,
) -> DataFrame:
    """The job's data quality checks on real inputs and outputs.

    unknown_status (>= 1), negative_flag_mismatch (0), bad_yearmonth_length
    (0), enriched_columns (3), monthly_rows (> 0), stats_columns (4),
    flagged_rows_excess (0), bad_flags (0), numtrans_excess (0) and
    duplicate_customer_keys (0).  A duplicated customer key fails the last
    three that compare row counts.
    """
    t_rows = transactions.agg(F.count(F.lit(1)).alias("t"))
    c = clean.agg(
        F.count_if(F.col("Status_clean") == "Unknown").alias("unknown"),
        F.count_if(
            F.col("NegativeFlag") != F.when(F.col("Amount") < 0, F.lit(1)).otherwise(F.lit(0))
        ).alias("mismatch"),
        F.count_if(F.col("YearMonth").isNotNull() & (F.length("YearMonth") != 6)).alias("badym"),
    )
    m = monthly.agg(F.count(F.lit(1)).alias("mrows"), F.coalesce(F.sum("NumTrans"), F.lit(0)).alias("mtrans"))
    f = flagged.agg(
        F.count(F.lit(1)).alias("frows"),
        F.count_if(~F.coalesce(F.col("OutlierFlag").isin(*FLAGS), F.lit(False))).alias("badflags"),
    )
    d = duplicate_key_count(customers)
    n_enriched = sum(1 for col in ("Name", "Region", "SignupDate") if col in enriched.columns)
    n_stats = sum(1 for col in ("Region", "Q1", "Q3", "IQR") if col in flagged.columns)
    # Each input is a one-row aggregate.  Their values are stacked as
    # (metric, value) rows and folded back into one row, so no join is needed.
    parts = [t_rows, c, m, f, d]
    stacked = reduce(DataFrame.unionByName, [
        p.select(F.explode(F.create_map(*[x for name in p.columns for x in (F.lit(name), F.col(name).cast("long"))])))
        for p in parts
    ])
    names = [name for p in parts for name in p.columns]
    one = stacked.agg(*[F.max(F.when(F.col("key") == name, F.col("value"))).alias(name) for name in names])
    col = F.col
    return _check_rows(one, [
        ("unknown_status", col("unknown"), col("unknown") >= 1),
        ("negative_flag_mismatch", col("mismatch"), col("mismatch") == 0),
        ("bad_yearmonth_length", col("badym"), col("badym") == 0),
        ("enriched_columns", F.lit(n_enriched), F.lit(n_enriched == 3)),
        ("monthly_rows", col("mrows"), col("mrows") > 0),
        ("stats_columns", F.lit(n_stats), F.lit(n_stats == 4)),
        ("flagged_rows_excess", col("frows") - col("t"), col("frows") == col("t")),
        ("bad_flags", col("badflags"), col("badflags") == 0),
        ("numtrans_excess", col("mtrans") - col("t"), col("mtrans") == col("t")),
        ("duplicate_customer_keys", col("dups"), col("dups") == 0),
    ])


def input_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per (table, column): rows, nulls, distinct non-null values and, for
    string columns, empty strings and the shortest and longest value in characters.

    Each column is counted by value and those counts are summed up, so a scan reads
    only its own column, no row is copied and distinct counts are exact.
    """
    parts = []
    for name, df in tables.items():
        for field in df.schema.fields:
            value, rows = F.col("value"), F.col("rows")
            is_text = isinstance(field.dataType, T.StringType)
            only_text = lambda column, kind: (column if is_text else F.lit(None)).cast(kind)
            counts = df.groupBy(F.col(f"`{field.name}`").alias("value")).agg(F.count(F.lit(1)).alias("rows"))
            parts.append(counts.agg(
                F.coalesce(F.sum("rows"), F.lit(0)).alias("n_rows"),
                F.coalesce(F.sum(F.when(value.isNull(), rows)), F.lit(0)).alias("n_null"),
                F.count("value").alias("n_distinct"),
                only_text(F.coalesce(F.sum(F.when(value == "", rows)), F.lit(0)) if is_text else None, "long").alias("n_empty"),
                only_text(F.min(F.length("value")) if is_text else None, "int").alias("min_length"),
                only_text(F.max(F.length("value")) if is_text else None, "int").alias("max_length"),
            ).select(F.lit(name).alias("table"), F.lit(field.name).alias("column"), "*"))
    return reduce(DataFrame.unionByName, parts).orderBy("table", "column")


def duplicate_customer_keys(customers: DataFrame, transactions: DataFrame, key: str = "CustomerID") -> DataFrame:
    """Keys stored more than once, with the transaction rows each multiplies.

    copies: stored rows of the key; tx_rows: its transaction rows; extra_rows
    = tx_rows * (copies - 1), the rows enrichment adds; regions: distinct
    non-null Region values among the copies.  Transaction counts are
    pre-aggregated per key before they meet the duplicated keys.
    """
    dups = customers.groupBy(key).agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("Region").alias("regions"),
    ).where(F.col("copies") > 1)
    tx_counts = transactions.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("tx_rows"))
    joined = dups.join(tx_counts, on=key, how="left")
    tx_rows = F.coalesce(F.col("tx_rows"), F.lit(0)).cast("long")
    return joined.select(
        F.col(key).cast("long").alias(key),
        F.col("copies").cast("long").alias("copies"),
        tx_rows.alias("tx_rows"),
        (tx_rows * (F.col("copies") - 1)).cast("long").alias("extra_rows"),
        F.col("regions").cast("long").alias("regions"),
    ).orderBy(key)


def orphan_transactions(transactions: DataFrame, customers: DataFrame, key: str = "CustomerID") -> DataFrame:
    """Per customer key missing from the customer table (null is one group):
    rows, total of non-null amounts, first and last transaction date.

    Customer keys are aggregated together with the transactions, so nothing is joined or
    sorted by row, and a hot key is combined before the shuffle.
    """
    rows = transactions.select(key, money_cents("Amount").alias("__cents"), "TranDate", F.lit(False).alias("__known"))
    known = customers.where(F.col(key).isNotNull()).select(key, F.lit(True).alias("__known"))
    orphans = rows.unionByName(known, allowMissingColumns=True).groupBy(key).agg(
        F.count(F.lit(1)).alias("tx_rows"),
        F.sum("__cents").alias("__cents"),
        F.min("TranDate").alias("first_date"),
        F.max("TranDate").alias("last_date"),
        F.bool_or("__known").alias("__known"),
    ).where(~F.col("__known"))
    return orphans.select(
        key,
        F.col("tx_rows").cast("long").alias("tx_rows"),
        (F.col("__cents").cast("double") / F.lit(100.0)).alias("TotalAmt"),
        "first_date",
        "last_date",
    ).orderBy(F.col(key).asc_nulls_first())


def reconcile_monthly(
    left: DataFrame,
    right: DataFrame,
    keys: tuple[str, ...] = ("Region", "YearMonth"),
    tolerance: float = 0.01,
) -> DataFrame:
    """Key-by-key comparison of two monthly outputs.

    Keys match exactly, null equal to null.  Each *_diff is right minus left.
    matches: present on both sides, equal counts, and amounts within the
    tolerance (or null on both sides).
    """
    measures = ["NumTrans", "TotalAmt", "AvgAmt", "NumNegatives"]
    l = left.select(*[F.col(k).alias(f"l_{k}") for k in keys], *[F.col(m).alias(f"l_{m}") for m in measures],
                    F.lit(True).alias("in_left"))
    r = right.select(*[F.col(k).alias(f"r_{k}") for k in keys], *[F.col(m).alias(f"r_{m}") for m in measures],
                     F.lit(True).alias("in_right"))
    cond = [F.col(f"l_{k}").eqNullSafe(F.col(f"r_{k}")) for k in keys]
    j = l.join(r, on=cond, how="full_outer")
    in_l = F.coalesce(F.col("in_left"), F.lit(False))
    in_r = F.coalesce(F.col("in_right"), F.lit(False))

    def diff(m: str) -> Column:
        return F.col(f"r_{m}") - F.col(f"l_{m}")

    def close(m: str) -> Column:
        both_null = F.col(f"l_{m}").isNull() & F.col(f"r_{m}").isNull()
        return both_null | F.coalesce(F.abs(diff(m)) <= F.lit(tolerance), F.lit(False))

    matches = in_l & in_r & F.coalesce((diff("NumTrans") == 0) & (diff("NumNegatives") == 0), F.lit(False)) \
        & close("TotalAmt") & close("AvgAmt")
    return j.select(
        *[F.when(in_l, F.col(f"l_{k}")).otherwise(F.col(f"r_{k}")).alias(k) for k in keys],
        in_l.alias("in_left"),
        in_r.alias("in_right"),
        diff("NumTrans").cast("long").alias("numtrans_diff"),
        diff("TotalAmt").cast("double").alias("totalamt_diff"),
        diff("AvgAmt").cast("double").alias("avgamt_diff"),
        diff("NumNegatives").cast("long").alias("numnegatives_diff"),
        matches.alias("matches"),
    ).orderBy(*[F.col(k).asc_nulls_first() for k in keys])


def reconcile_outliers(left: DataFrame, right: DataFrame) -> DataFrame:
    """Row counts per (Region, OutlierFlag) of two outlier outputs.

    Fails, naming the columns, when the two inputs' column names differ as
    sets.  Counts absent on one side are 0; matches is true when equal.
    """
    only_left = sorted(set(left.columns) - set(right.columns))
    only_right = sorted(set(right.columns) - set(left.columns))
    if only_left or only_right:
        raise ValueError(
            f"outlier outputs differ in columns: only in left {only_left}, only in right {only_right}"
        )
    keys = ["Region", "OutlierFlag"]
    lc = left.groupBy(*keys).agg(F.count(F.lit(1)).alias("left_rows"))
    rc = right.groupBy(*keys).agg(F.count(F.lit(1)).alias("right_rows"))
    j = lc.alias("l").join(
        rc.alias("r"),
        on=[F.col(f"l.{k}").eqNullSafe(F.col(f"r.{k}")) for k in keys],
        how="full_outer",
    )
    lr = F.coalesce(F.col("left_rows"), F.lit(0)).cast("long")
    rr = F.coalesce(F.col("right_rows"), F.lit(0)).cast("long")
    return j.select(
        *[F.coalesce(F.col(f"l.{k}"), F.col(f"r.{k}")).alias(k) for k in keys],
        lr.alias("left_rows"),
        rr.alias("right_rows"),
        (lr == rr).alias("matches"),
    ).orderBy(*[F.col(k).asc_nulls_first() for k in keys])


def fence_method_comparison(
    enriched: DataFrame,
    group: str = "Region",
    value: str = "Amount",
    multiplier: float = 1.5,
) -> DataFrame:
    """Rows whose outlier flag depends on the quartile definition.

    The three exact definitions share one selection run; their fences reach
    the rows through one broadcast join of a one-row-per-group table.
    """
    stats = exact_quartiles(enriched, group, value, methods=("discrete", "linear", "averaged"))
    wide = None
    for m, s in stats.items():
        part = s.select(group, *[F.col(c).alias(f"{c}_{m}") for c in ("Q1", "Q3", "IQR")])
        wide = part if wide is None else wide.join(part, on=group, how="full_outer")
    small = broadcast_if_small(materialize_small(wide), TARGET_BROADCAST_ROWS)
    joined = enriched.where(F.col(value).isNotNull()).select("TransactionID", "LoadedAt", group, value).join(
        small, on=group, how="left"
    )
    flags = {
        m: classify_fences(value, f"Q1_{m}", f"Q3_{m}", f"IQR_{m}", multiplier)
        for m in ("discrete", "linear", "averaged")
    }
    out = joined.select(
        "TransactionID", "LoadedAt", group, value,
        flags["discrete"].alias("flag_discrete"),
        flags["linear"].alias("flag_linear"),
        flags["averaged"].alias("flag_averaged"),
    )
    differs = (F.col("flag_discrete") != F.col("flag_linear")) | (F.col("flag_discrete") != F.col("flag_averaged"))
    return out.where(differs).orderBy(
        F.col(group).asc_nulls_first(), F.col(value).desc_nulls_last(), "TransactionID", "LoadedAt"
    )


def status_transitions(transactions: DataFrame) -> DataFrame:
    """Re-delivered transactions whose status changed, per month and change.

    Per TransactionID, the first and latest delivered versions (by LoadedAt)
    are compared; a transaction counts when it has more than one distinct
    LoadedAt and its Status differs between the two (null compared as a
    value).  One row per (YearMonth of TranDate, first_status,
    latest_status) with the number of transactions and their latest total.
    The per-transaction step is a hash aggregate on a high-cardinality key.
    """
    per_tx = transactions.groupBy("TransactionID").agg(
        F.min_by("Status", "LoadedAt").alias("first_status"),
        F.max_by("Status", "LoadedAt").alias("latest_status"),
        F.count_distinct("LoadedAt").alias("__versions"),
        F.max_by("TranDate", "LoadedAt").alias("__date"),
        F.max_by("Amount", "LoadedAt").alias("__amount"),
    )
    changed = per_tx.where((F.col("__versions") > 1) & ~F.col("first_status").eqNullSafe(F.col("latest_status")))
    keys = [F.date_format("__date", "yyyyMM").alias("YearMonth"), "first_status", "latest_status"]
    return changed.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("transactions"),
        (F.sum(money_cents("__amount")).cast("double") / F.lit(100.0)).alias("TotalAmt"),
    ).orderBy(*[F.col(c).asc_nulls_first() for c in ("YearMonth", "first_status", "latest_status")])
