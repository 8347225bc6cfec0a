"""The batch job: load, clean, enrich, total, flag, report and write."""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnscope import schemas
from txnscope.operators.clean import clean_joined, clean_transactions, split_schema_violations
from txnscope.operators.enrich import enrich_transactions
from txnscope.operators.joins import DEFAULT_BROADCAST_MAX_ROWS, materialize_small, spread_small_input
from txnscope.operators.outliers import attach_fences
from txnscope.operators.quantiles import group_quartiles
from txnscope.operators.reports import region_reports, region_trend
from txnscope.operators.summaries import MONTHLY_KEYS, monthly_region
from txnscope.sources.generate import generate_customers, generate_transactions
from txnscope.sources.readers import load_customers, load_transactions, report_regions_frame
from txnscope.session import fresh_dir
from txnscope.sources.sinks import read_in_order, write_table

log = logging.getLogger("txnscope.pipeline")


@dataclass
class PipelineResult:
    """The tables one run produced and the folders it wrote."""

    transactions: DataFrame
    customers: DataFrame
    enriched: DataFrame
    monthly: DataFrame
    stats: DataFrame
    outliers: DataFrame
    reports: DataFrame
    trend: DataFrame
    written: dict[str, str] = field(default_factory=dict)
    kept: DataFrame | None = None

    def release(self) -> None:
        """Free the cached enriched table of a small-input run, if any."""
        if self.kept is not None:
            self.kept.unpersist()
            self.kept = None


def run_pipeline(
    spark: SparkSession,
    output_base: str,
    transactions: DataFrame | str | None = None,
    customers: DataFrame | str | None = None,
    report_regions: DataFrame | list[str] | None = None,
    quartiles: str = "approx",
    accuracy: int = 10000,
    single_file: bool = False,
    write_parquet_copy: bool = False,
    write: bool = True,
    broadcast_max_rows: int = DEFAULT_BROADCAST_MAX_ROWS,
    spread_input: bool = False,
) -> PipelineResult:
    """Run the whole job and write its outputs below ``output_base``.

    Inputs are paths (Parquet or header CSV by suffix), DataFrames, or None
    to generate the default sample (20 customers, 600 transactions).  Writes
    ``tx_outliers.csv`` and ``monthly_region.csv`` (header CSV folders, each
    replaced whole; the parts of the first are gzipped unless ``single_file`` is set), optionally ``outlib.tx_outliers`` as Parquet, plus the
    region reports ``region_reports.csv`` and ``region_trend.csv``.

    The enriched table feeds every output.  When the customer table is
    small enough to broadcast, each output recomputes it from the scan,
    reading only the columns that output needs, which is cheaper than
    holding every column in a cache.  When the customers must be joined by
    shuffle, the enriched rows are written once as Parquet below the shared
    folder and every output reads that table instead.  ``spread_input`` deals
    the transactions to all cores once and keeps the enriched rows for the run; it
    helps when they arrive as one large file with a single row group.
    """
    scanned = isinstance(transactions, str)
    if scanned:
        transactions = load_transactions(spark, transactions)
    elif transactions is None:
        transactions = generate_transactions(spark)
    if isinstance(customers, str):
        customers = load_customers(spark, customers)
    elif customers is None:
        customers = generate_customers(spark)
    if report_regions is None:
        report_regions = schemas.DEFAULT_REPORT_REGIONS
    if isinstance(report_regions, list):
        report_regions = report_regions_frame(spark, report_regions)

    if spread_input:
        transactions = spread_small_input(transactions)
    enriched = clean_joined(enrich_transactions(transactions, customers, broadcast_max_rows=broadcast_max_rows), transactions)
    kept = None
    if write and customers.count() > broadcast_max_rows:
        path = write_table(enriched, fresh_dir(spark, "enriched") + "/enriched")
        enriched = spark.read.parquet(path)
    elif spread_input:
        kept = enriched = enriched.persist(StorageLevel.MEMORY_AND_DISK)
    # Computed once for its own file and for the trend.
    totals = materialize_small(monthly_region(enriched, sort=False))
    monthly = totals.orderBy(*[F.col(k).asc_nulls_first() for k in MONTHLY_KEYS])
    stats = group_quartiles(enriched, "Region", "Amount", method=quartiles, accuracy=accuracy)
    unsorted = attach_fences(enriched, stats, sort=False)
    # Cleaned columns follow from the others, so the sort does not carry them.
    sorted_rows = attach_fences(enriched.drop(*schemas.CLEAN_COLUMNS), stats)
    outliers = clean_transactions(sorted_rows).select(*unsorted.columns)
    written = {}
    if write and write_parquet_copy:
        # Sorted once: all that follows reads the copy, in its order where that matters.
        written["outlib.tx_outliers"] = write_table(outliers, f"{output_base}/outlib.tx_outliers")
        unsorted = spark.read.parquet(written["outlib.tx_outliers"])
        outliers = read_in_order(spark, written["outlib.tx_outliers"])
    reports = region_reports(unsorted, report_regions)
    trend = region_trend(totals, report_regions)
    result = PipelineResult(transactions, customers, enriched, monthly, stats, outliers, reports, trend, written)
    if write:
        result.written["tx_outliers"] = write_table(outliers, f"{output_base}/tx_outliers.csv", "csv", single_file=single_file, compressed=not single_file)
        result.written["monthly_region"] = write_table(monthly, f"{output_base}/monthly_region.csv", "csv", single_file=single_file)
        result.written["region_reports"] = write_table(reports, f"{output_base}/region_reports.csv", "csv", single_file=True)
        result.written["region_trend"] = write_table(trend, f"{output_base}/region_trend.csv", "csv", single_file=True)
        log.info("pipeline wrote %s", result.written)
    result.kept = kept
    return result


def screen_transactions(transactions: DataFrame, folder: str) -> tuple[str, str]:
    """Write rows without a key to ``folder/quarantine`` and all others, cleaned, to ``folder/clean``."""
    violations, valid = split_schema_violations(transactions)
    return (write_table(violations, f"{folder}/quarantine"),
            write_table(clean_transactions(valid), f"{folder}/clean"))


def self_check(spark: SparkSession, raise_on_failure: bool = True) -> DataFrame:
    """The job's built-in check: generate 5 customers and 50 transactions
    (seeds 1 and 2), run every stage and test the quality properties.

    Writes nothing.  Returns the (check, observed, passed) table; with
    ``raise_on_failure`` a failed check raises ``AssertionError``.
    """
    from txnscope.operators.quality import quality_checks

    customers = generate_customers(spark, seed=1, n_customers=5)
    transactions = generate_transactions(spark, seed=2, n_transactions=50)
    result = run_pipeline(spark, output_base="", transactions=transactions, customers=customers, write=False)
    clean = clean_transactions(transactions)
    checks = quality_checks(
        transactions, customers, clean, result.enriched, result.monthly, attach_fences(result.enriched, result.stats,
                                                                                       sort=False)
    ).collect()
    result.release()
    failed = [r["check"] for r in checks if not r["passed"]]
    if failed and raise_on_failure:
        raise AssertionError(f"self check failed: {', '.join(failed)}")
    return spark.createDataFrame(checks)
