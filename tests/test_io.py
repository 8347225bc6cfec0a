"""Readers and writers: format detection, schema checks and exact round trips."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from txnscope import schemas
from txnscope.operators import summaries
from txnscope.sources import readers, sinks
from txnscope.sources.generate import generate_customers, generate_transactions

# Odd strings a delivery may hold: empty, padded, quoted, separators,
# accented letters and a long free-text remark.  Made up for the test.
ODD_STATUS = ["", " Completed", "REFUNDED", 'say "hi", ok', "a,b;c", "Zoë Ångström", "x" * 250, None]


def odd_transactions(spark):
    rows = []
    for i, status in enumerate(ODD_STATUS, 1):
        rows.append((i, None if i == 3 else 1000 + i, dt.date(2024, 1, i) if i != 4 else None,
                     None if i == 5 else (-1) ** i * i * 1.01, " ACH" if i % 2 else None, status,
                     dt.datetime(2024, 1, i, 23, 59, 59, 123456)))
    rows.append(rows[0])
    return spark.createDataFrame(rows, schemas.TRANSACTIONS)


def same_rows(a, b) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_csv_round_trip_keeps_every_value(spark, scratch):
    original = odd_transactions(spark)
    path = sinks.write_table(original, f"{scratch}/payments.csv", "csv")
    back = readers.read_csv(spark, path, schemas.TRANSACTIONS)
    assert back.schema == schemas.TRANSACTIONS
    assert same_rows(original, back)


def test_csv_write_replaces_earlier_output(spark, scratch):
    original = odd_transactions(spark)
    sinks.write_table(original, f"{scratch}/out.csv", "csv")
    path = sinks.write_table(original.limit(2), f"{scratch}/out.csv", "csv")
    assert readers.read_csv(spark, path, schemas.TRANSACTIONS).count() == 2


def test_single_file_csv_keeps_order(spark, scratch):
    df = spark.range(0, 5000, 1, 8).selectExpr("cast(id % 97 as string) as k", "id").orderBy("k", "id")
    path = sinks.write_table(df, f"{scratch}/sorted.csv", "csv", single_file=True)
    files = [f for f in glob.glob(os.path.join(path, "part-*")) if not f.endswith(".crc")]
    assert len(files) == 1
    back = readers.read_csv(spark, files[0], df.schema)
    assert [tuple(r) for r in back.collect()] == [tuple(r) for r in df.collect()]


@pytest.mark.parametrize("suffix", ["x.parquet", "x.PARQ", "x.Parq", "plain_parquet"])
def test_parquet_by_suffix_or_detection(spark, scratch, suffix):
    original = odd_transactions(spark)
    path = sinks.write_table(original, f"{scratch}/{suffix}")
    assert same_rows(readers.load_transactions(spark, path), original)


@pytest.mark.parametrize("suffix", ["x.csv", "x.CSV", "plain_csv"])
def test_csv_by_suffix_or_detection(spark, scratch, suffix):
    original = odd_transactions(spark)
    path = sinks.write_table(original, f"{scratch}/{suffix}", "csv")
    assert same_rows(readers.load_transactions(spark, path), original)


def test_missing_path_fails_without_fallback(spark, scratch):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        readers.read_any(spark, os.path.join(scratch, "nothing_here"))


def test_missing_required_column_is_named(spark, scratch):
    path = sinks.write_table(odd_transactions(spark).drop("Status"), f"{scratch}/t.parquet")
    with pytest.raises(ValueError, match="Status"):
        readers.load_transactions(spark, path)
    path = sinks.write_table(generate_customers(spark, n_customers=3).drop("SignupDate"), f"{scratch}/c.parquet")
    with pytest.raises(ValueError, match="SignupDate"):
        readers.load_customers(spark, path)


def test_load_casts_to_declared_types(spark, scratch):
    narrow = odd_transactions(spark).selectExpr(
        "cast(TransactionID as int) as TransactionID", "cast(CustomerID as int) as CustomerID",
        "TranDate", "Amount", "PaymentMethod", "Status", "LoadedAt", "1 as Extra")
    path = sinks.write_table(narrow, f"{scratch}/n.parquet")
    loaded = readers.load_transactions(spark, path)
    assert loaded.schema.fields[:7] == schemas.TRANSACTIONS.fields
    assert loaded.columns[-1] == "Extra"


def test_partitioned_write_keeps_region_values(spark, scratch):
    rows = [(i, r) for i, r in enumerate(["North", "", " South", "north", "007", "North"])]
    df = spark.createDataFrame(rows, "id long, Region string")
    path = sinks.write_partitioned(df, os.path.join(scratch, "by_region"))
    folders = sorted(os.path.basename(p) for p in glob.glob(os.path.join(path, "Region=*")))
    assert len(folders) == 5
    back = sinks.read_partitioned(spark, path, df.schema)
    assert same_rows(back, df)
    for value in ["North", "", " South", "007"]:
        got = sorted(r["id"] for r in back.where(F.col("Region") == value).collect())
        assert got == sorted(i for i, r in rows if r == value)


def test_generators_are_reproducible_under_any_partitioning(spark):
    as_of = dt.date(2025, 10, 31)
    a = generate_transactions(spark, seed=31, n_transactions=2000, as_of=as_of, partitions=1)
    b = generate_transactions(spark, seed=31, n_transactions=2000, as_of=as_of, partitions=7)
    assert same_rows(a, b)
    c = generate_customers(spark, seed=8, n_customers=10, as_of=as_of, partitions=3)
    assert same_rows(c, generate_customers(spark, seed=8, n_customers=10, as_of=as_of))


def test_generator_distributions(spark):
    as_of = dt.date(2025, 10, 31)
    tx = generate_transactions(spark, seed=98765, n_transactions=20000, as_of=as_of).collect()
    assert len(tx) == 20000 and [r["TransactionID"] for r in tx[:3]] == [1, 2, 3]
    assert {r["CustomerID"] for r in tx} == set(range(1000, 1020))
    assert {r["PaymentMethod"] for r in tx} == {"Card", "ACH", "Check", "Cash"}
    assert {r["Status"] for r in tx} == {"", "Completed", "Refunded"}
    negatives = sum(r["Amount"] < 0 for r in tx) / len(tx)
    assert 0.33 < negatives < 0.41
    empty = sum(r["Status"] == "" for r in tx) / len(tx)
    assert 0.01 < empty < 0.03
    assert all(as_of - dt.timedelta(days=730) <= r["TranDate"] <= as_of for r in tx)
    assert all(round(r["Amount"], 2) == r["Amount"] for r in tx)
    cust = generate_customers(spark, seed=845, n_customers=20, as_of=as_of).collect()
    assert [r["CustomerID"] for r in cust] == list(range(1000, 1020))
    assert cust[0]["Name"] == "Cust_1000"
    assert {r["Region"] for r in cust} <= {"North", "South", "East", "West"}


def test_csv_columns_are_matched_by_header_name(spark, scratch):
    original = odd_transactions(spark)
    moved = original.select("CustomerID", "Status", F.lit("x").alias("Note"), "TransactionID", "TranDate", "Amount", "PaymentMethod")
    back = readers.load_transactions(spark, sinks.write_table(moved, f"{scratch}/moved.csv", "csv"))
    assert back.columns == ["TransactionID", "CustomerID", "TranDate", "Amount", "PaymentMethod", "Status", "Note"]
    assert same_rows(back.drop("Note"), original.drop("LoadedAt"))
    with pytest.raises(ValueError, match="Status"):
        readers.load_transactions(spark, sinks.write_table(moved.drop("Status"), f"{scratch}/less.csv", "csv"))


def test_payment_methods_keep_exact_spellings_only(spark):
    tx = spark.createDataFrame([("Card",), ("Card",), ("card",), (None,), ("",)], "PaymentMethod string")
    got = [tuple(r) for r in summaries.payment_method_values(tx).collect()]
    assert got == [("Card", "Card", 2), (None, "Unknown", 1), ("", "Unknown", 1), ("card", "Unknown", 1)]
