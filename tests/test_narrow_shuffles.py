"""Steps that move all transactions between tasks carry and count no more than they need."""

from __future__ import annotations

import datetime as dt
import glob

import pytest
from pyspark.sql import functions as F

from txnscope import schemas
from txnscope.operators.clean import clean_joined, clean_transactions, latest_versions
from txnscope.operators.deliveries import monthly_restatements
from txnscope.operators.enrich import enrich_transactions
from txnscope.operators.joins import left_join_dimension, materialize
from txnscope.plans import queries as q
from txnscope.sources import readers, sinks


def _plan(df) -> str:
    """The optimized steps, without the scans, which list all columns of a file."""
    lines = df._jdf.queryExecution().optimizedPlan().toString().splitlines()
    return "\n".join(line for line in lines if "Relation [" not in line)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("tables"))
    day, at = dt.date(2024, 1, 5), dt.datetime(2024, 1, 6)
    rows = [(i, i % 4 or None, day, float(i), "Card", "Completed", at + dt.timedelta(days=i)) for i in range(40)]
    rows += [(1, 1, day, 7.5, None, "Refunded", at + dt.timedelta(days=90))]
    spark.createDataFrame(rows, schemas.TRANSACTIONS).write.parquet(f"{folder}/payments.parquet")
    people = [(1, "Ann", "North", day), (2, "Bo", "NORTH", None), (3, None, "South", day)]
    spark.createDataFrame(people, schemas.CUSTOMERS).write.parquet(f"{folder}/customers.parquet")
    readers.report_regions_frame(spark, ["north", "South"]).write.parquet(f"{folder}/report_regions.parquet")
    return folder


def test_latest_versions_shuffle_only_used_columns(spark, tables):
    latest = latest_versions(q.payments(spark, tables))
    assert "PaymentMethod" not in _plan(latest.select("TransactionID", "Amount"))
    assert [r["Amount"] for r in latest.where("TransactionID = 1").collect()] == [7.5]


def test_counting_frequent_keys_does_not_compute_the_fact_table(spark, tables):
    tx, people = q.payments(spark, tables), q.customers(spark, tables)
    computed = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def costly(amount):
        computed.add(1)
        return amount

    fact = tx.withColumn("Amount", costly("Amount")).where("Amount is not null")
    joined = left_join_dimension(fact, people, "CustomerID", broadcast_max_rows=0, key_source=tx)
    assert computed.value == 0 and "__salt" in _plan(joined)
    assert joined.count() == tx.count()


def test_orphans_are_combined_per_customer_before_the_shuffle(spark, tables):
    orphans = q.orphan_transactions(spark, tables)
    assert "Join" not in _plan(orphans)
    assert [(r["CustomerID"], r["tx_rows"]) for r in orphans.collect()] == [(None, 10)]


def test_large_tables_are_computed_once(spark):
    computed = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def costly(n):
        computed.add(1)
        return n

    kept, rows = materialize(spark.range(100).select(costly("id").alias("n")).repartition("n"), max_rows=5)
    assert rows is None and kept.agg(F.sum("n")).first()[0] == 4950
    assert computed.value == 100


def test_restatements_shuffle_no_unused_columns(spark, tables):
    assert "PaymentMethod" not in _plan(monthly_restatements(q.payments(spark, tables), q.customers(spark, tables)))


@pytest.mark.parametrize("job", [q.flag_outliers, q.flag_outliers_discrete, q.flag_outliers_linear, q.flag_outliers_averaged])
def test_outlier_sort_carries_no_derived_columns(spark, tables, job):
    flagged = job(spark, tables)
    sorted_part = _plan(flagged).partition("Sort [")[2]
    assert sorted_part and "Status_clean" not in sorted_part and "OutlierFlag" not in sorted_part
    assert flagged.columns == schemas.OUTLIERS.names


def test_cleaning_after_the_join_gives_the_same_rows(spark, tables):
    tx, people = q.payments(spark, tables), q.customers(spark, tables)
    before, after = enrich_transactions(clean_transactions(tx), people), clean_joined(enrich_transactions(tx, people), tx)
    assert before.schema == after.schema and before.exceptAll(after).isEmpty() and after.exceptAll(before).isEmpty()


def test_partitioned_write_completes_rows_after_the_shuffle(spark, scratch):
    rows = spark.createDataFrame([("a", 1), ("b", 2)], "Region string, n int")
    path = sinks.write_partitioned(rows, f"{scratch}/parts", complete=lambda r: r.withColumn("twice", F.col("n") * 2))
    assert {tuple(r) for r in spark.read.parquet(path).select("Region", "n", "twice").collect()} == {("a", 1, 2), ("b", 2, 4)}


def test_sorted_tables_are_read_back_in_order(spark, scratch):
    rows = spark.range(1000).repartitionByRange(5, "id").sortWithinPartitions("id")
    path = sinks.write_table(rows, f"{scratch}/in order 100%")
    assert len(glob.glob(f"{path}/part-*")) == 5
    assert [r["id"] for r in sinks.read_in_order(spark, path).collect()] == list(range(1000))


def test_full_run_sorts_the_outlier_table_once(spark, tables):
    result = q.full_run_exact_quartiles(spark, tables)
    assert "Sort [" not in _plan(result)
    assert result.collect() == q.flag_outliers_discrete(spark, tables).collect()
