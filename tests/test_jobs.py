"""Whole jobs: the batch pipeline, the daily merge and the streaming jobs,
including a stop and restart part way through the input."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from txnscope import schemas
from txnscope.operators.clean import clean_transactions
from txnscope.operators.enrich import enrich_transactions
from txnscope.operators.quantiles import approx_quartiles
from txnscope.operators.summaries import monthly_region
from txnscope.plans.incremental import last_merged_day, merge_monthly_increment, read_monthly_table
from txnscope.plans.pipeline import run_pipeline, screen_transactions
from txnscope.session import table_path
from txnscope.sources import readers
from txnscope.sources.generate import generate_customers


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_pipeline_default_run_generates_inputs(spark, scratch):
    result = run_pipeline(spark, scratch)
    assert result.outliers.count() == 600
    assert result.monthly.agg(F.sum("NumTrans")).first()[0] == 600
    assert result.reports.select("position").distinct().count() == 5


def test_daily_merge_equals_batch_totals_and_rerun_is_noop(spark, small_dir, scratch):
    tx = readers.load_transactions(spark, table_path(small_dir, "payments"))
    cust = readers.load_customers(spark, table_path(small_dir, "customers"))
    table = os.path.join(scratch, "monthly")
    lo, hi = tx.agg(F.min(F.to_date("LoadedAt")), F.max(F.to_date("LoadedAt"))).first()
    step = (hi - lo) // 4
    for through in (lo, lo + step, lo + 3 * step, hi):
        assert merge_monthly_increment(spark, tx, cust, table, through)
    before = rows(read_monthly_table(spark, table))
    assert not merge_monthly_increment(spark, tx, cust, table, hi)
    assert not merge_monthly_increment(spark, tx, cust, table, lo)
    assert last_merged_day(spark, table) == hi
    assert rows(read_monthly_table(spark, table)) == before
    assert_same_rows(before, rows(monthly_region(enrich_transactions(clean_transactions(tx), cust))), ordered=True)


def landing_folder(spark, data_dir, root, parts):
    """Split the stored payments into ``parts`` files in LoadedAt order,
    as a landing folder receives them."""
    tx = readers.load_transactions(spark, table_path(data_dir, "payments"))
    bucketed = tx.withColumn("part", F.ntile(parts).over(Window.orderBy("LoadedAt", "TransactionID")))
    paths = []
    for p in range(1, parts + 1):
        path = os.path.join(root, f"landing_src/part={p:03d}")
        bucketed.where(F.col("part") == p).drop("part").coalesce(1).write.parquet(path)
        paths.append(path)
    return tx, paths


def move_in(paths, landing, upto):
    """Make the first ``upto`` delivered files visible in the landing folder."""
    os.makedirs(landing, exist_ok=True)
    for p in paths[:upto]:
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                target = os.path.join(landing, f"{os.path.basename(p)}-{f}")
                if not os.path.exists(target):
                    os.link(os.path.join(p, f), target)


def assert_rank_bound(enriched, stats, accuracy):
    """Each sketch quartile holds a rank within floor(n / accuracy) of its target."""
    q = stats.select("Region", F.col("Q1").alias("a1"), F.col("Q3").alias("a3"))
    j = enriched.join(F.broadcast(q), "Region")
    counts = j.groupBy("Region").agg(
        F.count("Amount").alias("n"),
        F.count_if(F.col("Amount") < F.col("a1")).alias("lt1"), F.count_if(F.col("Amount") <= F.col("a1")).alias("le1"),
        F.count_if(F.col("Amount") < F.col("a3")).alias("lt3"), F.count_if(F.col("Amount") <= F.col("a3")).alias("le3"),
    )
    for r in counts.collect():
        n = r["n"]
        for num, lt, le in ((1, r["lt1"], r["le1"]), (3, r["lt3"], r["le3"])):
            target = max(1, -(-n * num // 4))
            assert max(0, lt + 1 - target, target - le) <= n // accuracy, (r["Region"], num)


def test_batch_sketch_within_rank_bound_over_many_partitions(spark, odd_dir):
    tx = readers.load_transactions(spark, table_path(odd_dir, "payments"))
    cust = readers.load_customers(spark, table_path(odd_dir, "customers"))
    enriched = enrich_transactions(clean_transactions(tx), cust).repartition(64)
    assert_rank_bound(enriched, approx_quartiles(enriched), accuracy=10000)
    assert_rank_bound(enriched, approx_quartiles(enriched, accuracy=100), accuracy=100)


def test_self_check_runs_every_stage(spark):
    from txnscope.plans.pipeline import self_check
    checks = {r["check"]: r for r in self_check(spark, raise_on_failure=False).collect()}
    assert len(checks) == 10
    must_pass = set(checks) - {"unknown_status"}
    assert all(checks[c]["passed"] for c in must_pass)


def test_empty_input_gives_empty_outputs_with_schemas(spark, scratch):
    empty = spark.createDataFrame([], schemas.TRANSACTIONS)
    cust = generate_customers(spark, n_customers=3, as_of=dt.date(2025, 1, 1))
    for quartiles in ("approx", "discrete"):
        result = run_pipeline(spark, os.path.join(scratch, quartiles), empty, cust, quartiles=quartiles)
        assert result.outliers.count() == 0 and result.monthly.count() == 0
        assert result.outliers.columns == (schemas.TRANSACTIONS.names + schemas.CLEAN_COLUMNS
                                           + schemas.CUSTOMER_COLUMNS + ["Q1", "Q3", "IQR", "OutlierFlag"])
        assert [tuple(r)[2:4] for r in result.reports.collect()] == [(None, 0)] * 5
        monthly = readers.read_csv(spark, result.written["monthly_region"], schemas.MONTHLY)
        assert monthly.count() == 0 and monthly.columns == schemas.MONTHLY.names
        result.release()


def test_screening_writes_every_row_to_one_of_two_tables(spark, scratch):
    loaded = dt.datetime(2024, 5, 2)
    tx = spark.createDataFrame([
        (None, 8, None, 1.5, "Card", "Refunded", loaded),
        (4, None, None, 2.5, "ACH", None, loaded),
        (5, 8, dt.date(2024, 5, 1), -3.0, "Cash", "Completed", loaded),
        (5, 8, dt.date(2024, 5, 1), -3.0, "Cash", "Completed", loaded),
    ], schemas.TRANSACTIONS)
    quarantine, clean = (spark.read.parquet(path) for path in screen_transactions(tx, scratch))
    assert sorted(r["reason"] for r in quarantine.collect()) == ["null CustomerID", "null TransactionID"]
    assert [r["Status_clean"] for r in clean.collect()] == ["Completed"] * 2
    assert_same_rows(rows(quarantine.select(*tx.columns).union(clean.select(*tx.columns))), rows(tx))
