"""Legacy files, masked tokens, restatements and top customers, on small made-up rows."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac

import pytest
from pyspark.sql import functions as F

from txnscope import schemas
from txnscope.functions.masking import keyed_token
from txnscope.operators.activity import region_top_customers, signup_cohort_activity
from txnscope.operators.deliveries import daily_load_quality, monthly_restatements

UTC = dt.timezone.utc
MAPPING = {"TransactionID": "NO", "CustomerID": "CUST", "TranDate": "DAY", "Amount": "AMT", "PaymentMethod": "PAY", "Status": "ST", "LoadedAt": "LOADED"}


@pytest.mark.parametrize("secret", ["short made-up secret", "long made-up secret " * 9])
def test_tokens_are_hmac_sha_256(spark, secret):
    rows = spark.createDataFrame([(7,), (8,), (None,), (7,)], "id long").select("id", keyed_token(F.col("id"), secret).alias("token")).collect()
    want = lambda text: hmac.new(secret.encode(), text.encode(), hashlib.sha256).hexdigest()
    assert [r["token"] for r in rows] == [want("=7"), want("=8"), want(""), want("=7")]


def transactions(spark, rows):
    at = lambda month, day: dt.datetime(2024, month, day, tzinfo=UTC)
    return spark.createDataFrame([(i, c, d, a, "Card", s, at(*loaded)) for i, c, d, a, s, loaded in rows], schemas.TRANSACTIONS)


def test_restatements_take_back_the_version_before(spark):
    jan = dt.date(2024, 1, 9)
    tx = transactions(spark, [
        (1, 7, jan, 10.0, "Completed", (1, 10)), (1, 7, jan, 10.0, "Refunded", (2, 1)), (1, 7, jan, 12.5, "Refunded", (3, 1)),
        (2, 7, jan, 5.0, "Completed", (1, 10)), (2, 7, jan, 5.0, "Completed", (2, 2)), (3, 8, None, None, None, (2, 2)),
    ])
    customers = spark.createDataFrame([(7, "Made Up", "North", None)], schemas.CUSTOMERS)
    assert [tuple(r) for r in monthly_restatements(tx, customers).collect()] == [
        ("North", "202401", "202401", 2, 15.0, 0, False), ("North", "202401", "202402", 0, 0.0, 1, True),
        ("North", "202401", "202403", 0, 2.5, 0, True), ("Unknown", None, "202402", 1, 0.0, 0, None)]


def test_daily_quality_counts_copies_and_versions_apart(spark):
    day = dt.date(2024, 1, 9)
    tx = transactions(spark, [
        (1, 7, day, 1.0, "Completed", (1, 10)), (1, 7, day, 1.0, "Completed", (1, 10)), (2, None, None, None, "?", (1, 10)),
        (1, 7, day, 1.0, "Refunded", (1, 12)), (3, 9, day, 1.0, None, (1, 12)),
    ])
    customers = spark.createDataFrame([(7, "A", "North", None), (7, "B", "South", None)], schemas.CUSTOMERS)
    assert [tuple(r) for r in daily_load_quality(tx, customers).collect()] == [
        (dt.date(2024, 1, 10), 3, 1, 0, 1, 1, 1, 1), (dt.date(2024, 1, 12), 2, 0, 1, 1, 0, 0, 1)]


def settled_rows(spark, rows):
    return spark.createDataFrame(rows, "CustomerID long, Name string, Region string, SignupDate date, TranDate date, Amount double")


def test_top_customers_are_cut_before_and_after_the_shuffle(spark, capsys):
    rows = settled_rows(spark, [(c, f"C{c}", "North", None, None, a) for c, a in [(1, 5.0), (2, 5.0), (3, 9.0), (3, None), (4, None), (5, -19.0)]])
    top = region_top_customers(rows, n=2)
    assert [tuple(r) for r in top.collect()] == [("North", 1, 3, "C3", 2, 9.0, None), ("North", 2, 1, "C1", 1, 5.0, None)]
    top.explain()
    plan = capsys.readouterr().out
    assert plan.count("WindowGroupLimit") >= 2 and "Partial" in plan and "Final" in plan


def test_cohorts_reach_back_before_signup(spark):
    day = dt.date
    rows = settled_rows(spark, [
        (1, "A", "North", day(2024, 1, 31), day(2024, 2, 1), 4.0), (1, "A", "North", day(2024, 1, 31), day(2024, 2, 28), None),
        (2, "B", "South", day(2024, 1, 1), day(2023, 12, 31), -1.0), (2, "B", "South", day(2024, 1, 1), None, 8.0), (3, "C", "East", None, day(2024, 1, 1), 8.0),
    ])
    customers = spark.createDataFrame([(c, None, None, day(2024, 1, 1)) for c in (1, 2, 4, 5)], schemas.CUSTOMERS)
    assert [tuple(r) for r in signup_cohort_activity(rows, customers).collect()] == [
        ("202401", -1, 4, 1, 0.25, 1, -1.0), ("202401", 1, 4, 1, 0.25, 2, 4.0)]
