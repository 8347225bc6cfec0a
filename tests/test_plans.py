"""Physical plans: broadcast joins, pruned scans, pushed filters, no Python."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import os

import pytest
from pyspark.sql import functions as F

from txnscope.operators.outliers import attach_fences
from txnscope.operators.quantiles import group_quartiles
from txnscope.plans import queries as q
from txnscope.sources import sinks


def plan(df, mode: str = "formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


def test_enrichment_broadcasts_small_dimension_and_prunes(spark, small_dir):
    text = plan(q.monthly_region(spark, small_dir))
    assert "BroadcastHashJoin" in text
    assert "SortMergeJoin" not in text
    scan = [line for line in text.splitlines() if "ReadSchema" in line and "TranDate" in line]
    assert scan and "Status" not in scan[0] and "PaymentMethod" not in scan[0] and "LoadedAt" not in scan[0]


def test_fences_join_is_broadcast(spark, small_dir):
    enriched = q.enrich_transactions(spark, small_dir)
    text = plan(attach_fences(enriched, group_quartiles(enriched, method="approx")), "simple")
    assert text.count("BroadcastHashJoin") == 2
    assert "Exchange rangepartitioning" in text


def test_summaries_aggregate_partially(spark, small_dir):
    text = plan(q.monthly_region(spark, small_dir), "simple")
    assert "partial_count" in text and "partial_sum" in text


def test_region_partition_filter_prunes_folders(spark, small_dir, scratch):
    flagged = q.flag_outliers_discrete(spark, small_dir).limit(200)
    path = sinks.write_partitioned(flagged, os.path.join(scratch, "by_region"))
    one = sinks.read_partitioned(spark, path, flagged.schema).where(F.col("Region") == "North")
    assert "PartitionFilters: [(coalesce(Region#" in plan(one)


def test_daily_merge_filter_reaches_the_scan(spark, small_dir):
    tx = q.payments(spark, small_dir)
    start = F.lit(dt.datetime(2024, 1, 2, tzinfo=dt.timezone.utc))
    text = plan(tx.where(F.col("LoadedAt") >= start).select("Amount"))
    assert "GreaterThanOrEqual(LoadedAt" in text


def test_few_split_inputs_are_spread_and_split_inputs_are_not(spark, small_dir, scratch):
    from txnscope.operators.joins import spread_small_input
    from txnscope.sources import readers
    from txnscope.sources.generate import generate_transactions

    one_row_group = q.payments(spark, small_dir)
    assert "Exchange" not in plan(one_row_group, "simple")
    assert "hashpartitioning(TransactionID" in plan(spread_small_input(one_row_group), "simple")
    many = spark.sparkContext.defaultParallelism * 2
    path = sinks.write_table(generate_transactions(spark, n_transactions=5000, partitions=many), f"{scratch}/t.parquet")
    split = spread_small_input(readers.load_transactions(spark, path))
    assert "Exchange" not in plan(split, "simple")
