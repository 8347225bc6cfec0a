"""One job per question a user asks of the transaction data.

Each function takes a session and the folder holding the input tables
(``payments``, ``customers`` and ``report_regions``, stored as
``<name>.parquet``) and returns the answer as a DataFrame.  Jobs that write
files put them in a fresh folder below the session's shared folder
(``spark.checkpoint.dir``) and return what they read back.
"""

from __future__ import annotations

import datetime as dt
import logging
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnscope import schemas
from txnscope.functions import utc_date
from txnscope.functions.masking import keyed_token
from txnscope.operators import activity, deliveries, quality, summaries
from txnscope.operators.clean import clean_transactions as _clean
from txnscope.operators.clean import clean_joined, latest_versions
from txnscope.operators.clean import unique_customers as _unique
from txnscope.operators.enrich import enrich_transactions as _enrich
from txnscope.operators.outliers import attach_fences
from txnscope.operators.outliers import flag_outliers as _flag
from txnscope.operators.quantiles import exact_quartiles, group_quartiles, rank_error
from txnscope.plans import stored_table
from txnscope.plans.incremental import merge_monthly_increment, read_monthly_table
from txnscope.plans.pipeline import run_pipeline, screen_transactions
from txnscope.session import case_sensitive, discard_dir, fresh_dir, table_path
from txnscope.sources import readers, sinks

log = logging.getLogger("txnscope.queries")


# ---------------------------------------------------------------- inputs


def payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The transaction table, cast to its declared schema."""
    return readers.load_transactions(spark, table_path(data_dir, "payments"))


def customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer dimension, cast to its declared schema; duplicate keys are
    kept.
    """
    return readers.load_customers(spark, table_path(data_dir, "customers"))


def requested_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The regions a user asked to see reports for, in the order asked."""
    return readers.load_report_regions(spark, table_path(data_dir, "report_regions"))


def load_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The payments input cast to its declared schema, every row kept."""
    return payments(spark, data_dir)


def load_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer dimension cast to its declared schema, with a logged
    count of keys stored more than once (they are joined as they are)."""
    df = customers(spark, data_dir)
    dups = quality.duplicate_key_count(df).first()["dups"]
    log.warning("customers: %d CustomerID value(s) stored more than once", dups)
    return df


# ---------------------------------------------------------------- core chain


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every payment with its standardised status, sign flag and month label,
    so later steps group on clean values while the raw ones stay visible.
    """
    return _clean(payments(spark, data_dir))


def enrich_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned payments with their customer's name, region and signup date;
    unmatched payments are kept under placeholder values so no amount is
    lost from the totals.
    """
    tx = payments(spark, data_dir)
    return clean_joined(_enrich(tx, customers(spark, data_dir)), tx)


def monthly_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """The job's main summary: rows, total, mean and negatives per region and
    month.
    """
    return summaries.monthly_region(enrich_transactions(spark, data_dir))


def _stats(method: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        stats = group_quartiles(enrich_transactions(spark, data_dir), "Region", "Amount", method=method)
        return stats.orderBy("Region")
    job.__name__ = f"region_stats_{method}"
    job.__doc__ = f"Q1, Q3 and IQR of Amount per Region, {method} quartiles."
    return job


region_stats_approx = _stats("approx")
region_stats_discrete = _stats("discrete")
region_stats_linear = _stats("linear")
region_stats_averaged = _stats("averaged")


def _flags(method: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        tx = payments(spark, data_dir)
        return clean_joined(_flag(_enrich(tx, customers(spark, data_dir)), method=method), tx)
    job.__name__ = f"flag_outliers_{method}"
    job.__doc__ = f"Every enriched row with its Region's fences and OutlierFlag, {method} quartiles."
    return job


flag_outliers = _flags("approx")
flag_outliers_discrete = _flags("discrete")
flag_outliers_linear = _flags("linear")
flag_outliers_averaged = _flags("averaged")


def _flagged_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact nearest-rank flags, unsorted, for the summaries built on them."""
    return _flag(enrich_transactions(spark, data_dir), method="discrete", sort=False)


# ---------------------------------------------------------------- summaries


def outlier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region and flag, how many payments and how much money the exact
    fences mark, to judge whether the outliers matter.
    """
    return summaries.outlier_summary(_flagged_exact(spark, data_dir))


def flag_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many payments carry each outlier flag over all regions, most
    frequent first.
    """
    return summaries.flag_distribution(_flagged_exact(spark, data_dir))


def region_flag_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regions by flag with row counts, empty cells zero, for a one-screen view
    of where outliers sit.
    """
    return summaries.region_flag_crosstab(_flagged_exact(spark, data_dir))


def monthly_outlier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region and month, the row count next to the High and Low counts, to
    see when outliers occurred.
    """
    return summaries.monthly_outlier_counts(_flagged_exact(spark, data_dir))


def monthly_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months by the standard regions with monthly totals in the cells, the
    wide layout legacy reports use.
    """
    return summaries.monthly_pivot(summaries.monthly_region(enrich_transactions(spark, data_dir), sort=False))


def distinct_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each region value after enrichment exactly as stored, with its row
    count, to spot spellings and placeholders.
    """
    return summaries.distinct_values(enrich_transactions(spark, data_dir), "Region")


def status_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw status spelling with its cleaned value and frequency, to review
    the status rule.
    """
    return summaries.status_values(payments(spark, data_dir))


def payment_method_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw payment method spelling with its cleaned value and frequency, to
    review the method field.
    """
    return summaries.payment_method_values(payments(spark, data_dir))


def legacy_date_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction dates in the legacy 01JAN2024 style, for comparison with
    legacy reports.
    """
    return summaries.legacy_dates(payments(spark, data_dir))


def dedup_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per transaction, its latest delivered version, so re-sent copies
    are not counted twice.
    """
    return latest_versions(payments(spark, data_dir))


def _latest_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    tx = payments(spark, data_dir)
    latest = latest_versions(tx)
    return clean_joined(_enrich(latest, customers(spark, data_dir), key_source=tx), latest)


def monthly_region_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly region totals over the latest version of each transaction."""
    return summaries.monthly_region(_latest_enriched(spark, data_dir))


def refund_share_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refunded transactions and amounts per region and month as a share of all,
    over the latest version of each transaction.
    """
    return summaries.refund_share(_latest_enriched(spark, data_dir))


def region_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly region totals against the month before, the year before and the
    year to date.
    """
    return summaries.region_growth(summaries.monthly_region(enrich_transactions(spark, data_dir), sort=False))


def unique_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer keys stored more than once settled to one row each."""
    return _unique(customers(spark, data_dir))


# ---------------------------------------------------------------- reports


# ---------------------------------------------------------------- quality


def quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The job's data quality checks on the real inputs and outputs, as (check,
    observed, passed) rows.
    """
    tx = payments(spark, data_dir)
    cust = customers(spark, data_dir)
    clean = _clean(tx)
    enriched = _enrich(clean, cust)
    monthly = summaries.monthly_region(enriched, sort=False)
    flagged = _flag(enriched, method="approx", sort=False)
    return quality.quality_checks(tx, cust, clean, enriched, monthly, flagged)


def input_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, nulls, distinct values, empty strings and string lengths of every
    input column, to see how dirty an input is before a run.
    """
    return quality.input_profile({
        "payments": payments(spark, data_dir),
        "customers": customers(spark, data_dir),
    })


def duplicate_customer_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer keys stored more than once and the transaction rows each would
    add in the join.
    """
    return quality.duplicate_customer_keys(customers(spark, data_dir), payments(spark, data_dir))


def orphan_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments whose customer is missing (null key as one group): rows, total
    and date range, the rows reported under region Unknown.
    """
    return quality.orphan_transactions(payments(spark, data_dir), customers(spark, data_dir))


def schema_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows breaking the non-null keys, from the quarantine table; the remaining
    rows are cleaned and written beside it.
    """
    quarantine, _ = screen_transactions(payments(spark, data_dir), fresh_dir(spark, "screened"))
    return spark.read.parquet(quarantine)


def sketch_rank_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far approximate quartiles fall from exact ones per region, in ranks, to
    choose the sketch accuracy for a data size.
    """
    return rank_error(enrich_transactions(spark, data_dir)).orderBy("Region")


def fence_method_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments whose flag depends on the quartile definition (nearest-rank,
    interpolated or averaged).
    """
    return quality.fence_method_comparison(enrich_transactions(spark, data_dir))


def reconcile_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag counts of nearest-rank against interpolated quartile fences."""
    enriched = enrich_transactions(spark, data_dir)
    stats = exact_quartiles(enriched, "Region", "Amount", methods=("discrete", "linear"))
    left = attach_fences(enriched, stats["discrete"], sort=False)
    right = attach_fences(enriched, stats["linear"], sort=False)
    return quality.reconcile_outliers(left, right)


# ---------------------------------------------------------------- files


def export_monthly_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly table written as a header CSV folder and read back with its
    schema.
    """
    path = sinks.write_table(monthly_region(spark, data_dir), fresh_dir(spark, "export") + "/monthly_region.csv", "csv")
    return sinks.read_csv_output(spark, path, schemas.MONTHLY)


def export_single_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly table written, in order, as one CSV part file and read back
    in file order.
    """
    path = sinks.write_table(monthly_region(spark, data_dir), fresh_dir(spark, "export") + "/monthly_region.csv", "csv", single_file=True)
    return sinks.read_csv_output(spark, path, schemas.MONTHLY)


def export_outliers_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exact-fence outlier table written as Parquet for later jobs and read
    back.
    """
    flagged = _flagged_exact(spark, data_dir)
    path = sinks.write_table(flagged, fresh_dir(spark, "export") + "/outlib.tx_outliers")
    return spark.read.parquet(path)


def export_partitioned_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exact-fence outlier table written as Parquet with one folder per
    region and read back whole.
    """
    tx = payments(spark, data_dir)
    enriched = _enrich(tx, customers(spark, data_dir))
    fences = group_quartiles(enriched, "Region", "Amount", method="discrete")
    complete = lambda rows: clean_joined(attach_fences(rows, fences, sort=False), tx)
    path = sinks.write_partitioned(enriched, fresh_dir(spark, "export") + "/tx_outliers_by_region", complete=complete)
    return sinks.read_partitioned(spark, path, complete(enriched).schema)


def _pipeline(spark: SparkSession, data_dir: str, quartiles: str) -> DataFrame:
    result = run_pipeline(
        spark,
        output_base=fresh_dir(spark, "run"),
        transactions=table_path(data_dir, "payments"),
        customers=table_path(data_dir, "customers"),
        report_regions=requested_regions(spark, data_dir),
        quartiles=quartiles,
        write_parquet_copy=True,
    )
    result.release()
    return result.outliers


def full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole job with approximate quartiles; returns the outlier table as
    written (read back from its Parquet copy), in output order."""
    return _pipeline(spark, data_dir, "approx")


def full_run_exact_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole job with exact nearest-rank quartiles."""
    return _pipeline(spark, data_dir, "discrete")


# ---------------------------------------------------------------- incremental


def incremental_monthly_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the payments into a stored monthly table in daily increments.

    Three runs: up to the middle load day, up to the last load day, then the
    last day again (which changes nothing).  The stored table then equals
    the monthly totals over the whole input.
    """
    tx = payments(spark, data_dir)
    cust = customers(spark, data_dir)
    bounds = tx.agg(F.min(utc_date("LoadedAt")).alias("lo"), F.max(utc_date("LoadedAt")).alias("hi")).first()
    table = fresh_dir(spark, "monthly_table")
    middle = bounds["lo"] + dt.timedelta(days=(bounds["hi"] - bounds["lo"]).days // 2)
    for through in (middle, bounds["hi"], bounds["hi"]):
        merge_monthly_increment(spark, tx, cust, table, through)
    return read_monthly_table(spark, table)


# ---------------------------------------------------------------- streaming


# ---------------------------------------------------------------- delivery


def load_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late rows arrive after their business date, per load month."""
    return summaries.load_lag_profile(payments(spark, data_dir))


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions re-delivered with a changed status, per month and change."""
    return quality.status_transitions(payments(spark, data_dir))


def customer_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer and month, over the latest version of each transaction:
    rows, total and refunded rows, the input of per-customer trend reports."""
    return summaries.customer_monthly_totals(_clean(latest_versions(payments(spark, data_dir))))


# ------------------------------------------- each transaction counted once


MASKING_SECRET = "spark.txnscope.maskingSecret"


def incremental_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same outlier table kept in store and brought up to date by three
    deliveries, each reading only its own days."""
    tx, dim = payments(spark, data_dir), customers(spark, data_dir)
    table = fresh_dir(spark, "outlier-table")
    first, last = tx.agg(F.min(utc_date("LoadedAt")), F.max(utc_date("LoadedAt"))).first()
    third = ((last or dt.date.today()) - (first or dt.date.today())) // 3
    for day in (last - 2 * third, last - third, last) if last else (dt.date.today(),):
        stored_table.append_deliveries(spark, tx, dim, table, day)
    return stored_table.read_outliers(spark, table)


def monthly_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each month of deliveries changed regional totals reported before,
    so that a restated figure can be explained."""
    return deliveries.monthly_restatements(payments(spark, data_dir), customers(spark, data_dir))


def daily_load_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copies, corrections and faulty values per delivery day, to find the day
    on which a source system sent bad data."""
    return deliveries.daily_load_quality(payments(spark, data_dir), customers(spark, data_dir))
