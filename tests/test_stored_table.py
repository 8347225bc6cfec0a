"""The settled run and the stored table that grows by deliveries, on small made-up rows."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from txnscope import schemas
from txnscope.plans import stored_table

UTC = dt.timezone.utc


def loaded(day: int, hour: int = 12) -> dt.datetime:
    return dt.datetime(2024, 3, day, hour, tzinfo=UTC)


def made_inputs(spark):
    """Made-up deliveries: a late correction, a copy, a row without a customer and a customer stored twice."""
    day = dt.date(2024, 3, 1)
    tx = [
        (1, 7, day, 10.0, "Card", "Completed", loaded(1)), (2, 7, day, 20.0, "Card", "Completed", loaded(1)),
        (2, 7, day, 20.0, "Card", "Completed", loaded(1)), (3, 8, day, -5.5, "ACH", "Pending", loaded(2)),
        (1, 7, day, 10.0, "Card", "Refunded", loaded(4)), (4, None, day, 1.0, "Cash", "Completed", loaded(4)),
        (95, 9, None, None, None, None, loaded(4)), (96, 7, day, 4000.0, "Card", "Completed", loaded(6)),
    ]
    customers = [(7, "Old", "North", dt.date(2023, 1, 1)), (7, "New", "South", dt.date(2023, 2, 1)), (8, None, None, None)]
    return spark.createDataFrame(tx, schemas.TRANSACTIONS), spark.createDataFrame(customers, schemas.CUSTOMERS)


def answers(df) -> dict:
    return {r["TransactionID"]: (r["Status"], r["Name"], r["Region"], r["Q1"], r["Q3"], r["OutlierFlag"]) for r in df.collect()}


SETTLED = {
    1: ("Refunded", "New", "South", 10.0, 20.0, "Normal"), 2: ("Completed", "New", "South", 10.0, 20.0, "Normal"),
    3: ("Pending", "Unknown_8", "Unknown", -5.5, -5.5, "Normal"), 95: (None, "Unknown_9", "Unknown", -5.5, -5.5, "Normal"),
    96: ("Completed", "New", "South", 10.0, 4000.0, "Normal"),
}
# With three amounts in South, 10, 20 and 4000, the third quartile is the largest.
SETTLED = {k: v[:4] + (4000.0,) + v[5:] if v[2] == "South" else v for k, v in SETTLED.items()}


@pytest.mark.parametrize("days", [(6,), (1, 2, 4, 4, 2, 7)])
def test_any_division_into_runs_gives_the_same_table(spark, scratch, days):
    tx, customers = made_inputs(spark)
    done = [stored_table.append_deliveries(spark, tx, customers, scratch, dt.date(2024, 3, d), block_size=3) for d in days]
    assert done == [all(d > e for e in days[:n]) for n, d in enumerate(days)]
    assert answers(stored_table.read_outliers(spark, scratch)) == SETTLED
    monthly = stored_table.read_monthly(spark, scratch).collect()
    assert [(r["Region"], r["YearMonth"], r["NumTrans"], r["TotalAmt"], r["AvgAmt"], r["NumNegatives"]) for r in monthly] == [
        ("South", "202403", 3, 4030.0, 4030.0 / 3, 0), ("Unknown", None, 1, None, None, 0), ("Unknown", "202403", 1, -5.5, -5.5, 1)]


@pytest.mark.parametrize("part", ["amounts", "quartiles", "log"])
def test_a_run_stopped_midway_changes_nothing_and_can_be_repeated(spark, scratch, monkeypatch, part):
    tx, customers = made_inputs(spark)
    stored_table.append_deliveries(spark, tx, customers, scratch, dt.date(2024, 3, 2), block_size=3)
    before = answers(stored_table.read_outliers(spark, scratch))
    write, entry = stored_table.write_table, spark.createDataFrame

    def stop(df, path, *args, **options):
        if f"/{part}/" in path:
            raise KeyboardInterrupt
        return write(df, path, *args, **options)

    def stop_entry(data, schema=None, *args, **options):
        if schema == stored_table._LOG:
            raise KeyboardInterrupt
        return entry(data, schema, *args, **options)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(stored_table, "write_table", stop)
        if part == "log":
            patch.setattr(spark, "createDataFrame", stop_entry)
        stored_table.append_deliveries(spark, tx, customers, scratch, dt.date(2024, 3, 6), block_size=3)
    assert answers(stored_table.read_outliers(spark, scratch)) == before
    assert stored_table.append_deliveries(spark, tx, customers, scratch, dt.date(2024, 3, 6), block_size=3)
    assert answers(stored_table.read_outliers(spark, scratch)) == SETTLED


def test_customer_refresh_corrects_rows_and_totals_once(spark, scratch):
    tx, customers = made_inputs(spark)
    earlier = customers.where(F.col("CustomerID") == 8)
    stored_table.append_deliveries(spark, tx, earlier, scratch, dt.date(2024, 3, 6), block_size=3)
    corrections = stored_table.refresh_customers(spark, customers, scratch, block_size=3).collect()
    assert {(r["TransactionID"], r["OldRegion"], r["NewRegion"], r["OldName"], r["NewName"]) for r in corrections} == {
        (n, "Unknown", "South", "Unknown_7", "New") for n in (1, 2, 96)}
    assert answers(stored_table.read_outliers(spark, scratch)) == SETTLED
    assert {r["Region"]: r["NumTrans"] for r in stored_table.read_monthly(spark, scratch).where("YearMonth is not null").collect()} == {"South": 3, "Unknown": 1}
    assert stored_table.refresh_customers(spark, customers, scratch, block_size=3).collect() == []


def test_customer_refresh_shuffles_no_stored_transaction(spark, scratch, monkeypatch):
    tx, customers = made_inputs(spark)
    stored_table.append_deliveries(spark, tx, customers.where("CustomerID = 8"), scratch, dt.date(2024, 3, 6), block_size=3)
    write, plans = stored_table._write_rows, []

    def watched(rows, *args):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        write(rows, *args)

    monkeypatch.setattr(stored_table, "_write_rows", watched)
    assert stored_table.refresh_customers(spark, customers, scratch, block_size=3).count() == 3
    assert len(plans) == 1 and "partitioning(" not in plans[0]
