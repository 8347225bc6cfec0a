"""Cleaning, enrichment, joins, summaries and reports on small hand-built rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from txnscope import schemas
from txnscope.operators import quality, summaries
from txnscope.operators.clean import clean_transactions, latest_versions, split_schema_violations, unique_customers
from txnscope.operators.enrich import enrich_transactions
from txnscope.operators.joins import hot_keys, left_join_dimension, materialize_small
from txnscope.operators.outliers import flag_outliers
from txnscope.sources.readers import report_regions_frame

T0 = dt.datetime(2024, 1, 1, 12, 0, 0)


def tx(spark, rows):
    """Rows of (TransactionID, CustomerID, TranDate, Amount, Status[, LoadedAt])."""
    full = []
    for r in rows:
        tid, cid, date, amount, status = r[:5]
        loaded = r[5] if len(r) > 5 else T0
        full.append((tid, cid, date, amount, "Card", status, loaded))
    return spark.createDataFrame(full, schemas.TRANSACTIONS)


def customers(spark, rows):
    return spark.createDataFrame(rows, schemas.CUSTOMERS)


D = dt.date


def test_cleaning_rules(spark):
    df = tx(spark, [
        (1, 31, D(2023, 10, 1), 18.75, "Completed"),
        (2, 32, D(2025, 10, 31), -7.2, "Refunded"),
        (3, 33, D(2024, 2, 29), 0.0, ""),
        (4, 34, D(2023, 12, 31), 64.1, None),
        (5, 1000, None, None, "completed"),
        (6, 1000, D(2024, 12, 31), -0.01, " Completed"),
        (7, 1000, D(2024, 6, 1), 1.0, "Pending"),
    ])
    out = {r["TransactionID"]: r for r in clean_transactions(df).collect()}
    assert clean_transactions(df).columns == schemas.TRANSACTIONS.names + schemas.CLEAN_COLUMNS
    assert [out[i]["Status_clean"] for i in range(1, 8)] == [
        "Completed", "Refunded", "Unknown", "Unknown", "Unknown", "Unknown", "Unknown"]
    assert [out[i]["NegativeFlag"] for i in range(1, 8)] == [0, 1, 0, 0, 0, 1, 0]
    assert [out[i]["YearMonth"] for i in range(1, 8)] == [
        "202310", "202510", "202402", "202312", None, "202412", "202406"]


CUST = [
    (1000, "Łódź Trading", "North", D(2022, 11, 30)),
    (1001, "Nkechi & Sons", "South", D(2019, 7, 4)),
    (7, None, None, D(2022, 2, 2)),
    (8, "Dana", "", None),
]


@pytest.mark.parametrize("broadcast_max_rows", [2_000_000, 0])
def test_enrichment_fills_unknowns(spark, broadcast_max_rows):
    df = clean_transactions(tx(spark, [
        (1, 1000, D(2024, 1, 1), 1.0, "Completed"),
        (2, 1001, D(2024, 1, 1), 2.0, "Completed"),
        (3, 9999, D(2024, 1, 1), 3.0, "Completed"),
        (4, None, D(2024, 1, 1), 4.0, "Completed"),
        (5, 7, D(2024, 1, 1), 5.0, "Completed"),
        (6, 8, D(2024, 1, 1), 6.0, "Completed"),
    ]))
    out = enrich_transactions(df, customers(spark, CUST), broadcast_max_rows=broadcast_max_rows)
    assert out.columns == schemas.TRANSACTIONS.names + schemas.CLEAN_COLUMNS + schemas.CUSTOMER_COLUMNS
    got = {r["TransactionID"]: (r["Name"], r["Region"], r["SignupDate"]) for r in out.collect()}
    assert got == {
        1: ("Łódź Trading", "North", D(2022, 11, 30)),
        2: ("Nkechi & Sons", "South", D(2019, 7, 4)),
        3: ("Unknown_9999", "Unknown", None),
        4: (None, "Unknown", None),
        5: ("Unknown_7", "Unknown", D(2022, 2, 2)),
        6: ("Dana", "", None),
    }


def test_duplicate_customer_key_multiplies_rows(spark):
    df = clean_transactions(tx(spark, [(1, 1000, D(2024, 1, 1), 1.0, "Completed")]))
    dup = customers(spark, CUST + [(1000, "Lodz Trading", "NORTH", None)])
    out = enrich_transactions(df, dup).collect()
    assert sorted((r["Name"], r["Region"]) for r in out) == [("Lodz Trading", "NORTH"), ("Łódź Trading", "North")]


def test_salted_join_equals_broadcast_join(spark):
    rows = [(i, 1000 if i % 3 else 1001 + i % 5, D(2024, 1, 1 + i % 28), float(i), "Completed") for i in range(1, 400)]
    rows += [(400, None, D(2024, 1, 1), 1.0, "Completed"), (401, 5555, None, None, None)]
    fact = tx(spark, rows)
    dim = customers(spark, CUST + [(1003, "C", "East", None), (1003, "C2", "West", None)])
    assert hot_keys(fact, "CustomerID", share=0.2) == [1000]
    salted = left_join_dimension(fact, dim, "CustomerID", broadcast_max_rows=0, hot_key_share=0.2, salt_buckets=7)
    plain = left_join_dimension(fact, dim, "CustomerID")
    # Key 1003 is stored twice, so each of its rows appears twice.
    assert salted.count() == plain.count() == len(rows) + sum(1 for r in rows if r[1] == 1003)
    assert salted.exceptAll(plain).isEmpty() and plain.exceptAll(salted).isEmpty()


def test_latest_versions_keeps_greatest_load(spark):
    later = dt.datetime(2024, 1, 5)
    df = tx(spark, [
        (1, 1000, D(2024, 1, 1), 1.0, "Completed", T0),
        (1, 1000, D(2024, 1, 1), 1.0, "Completed", T0),
        (1, 1000, D(2024, 1, 1), 1.0, "Refunded", later),
        (2, 1000, D(2024, 1, 1), 2.0, "Completed", T0),
        (2, 1000, D(2024, 1, 1), 2.0, "Completed", T0),
    ])
    got = sorted((r["TransactionID"], r["Status"]) for r in latest_versions(df).collect())
    assert got == [(1, "Refunded"), (2, "Completed")]


def test_schema_violations_split_exactly(spark):
    df = tx(spark, [
        (None, 1000, D(2024, 1, 1), 1.0, "Completed"),
        (None, None, D(2024, 1, 1), 1.0, "Completed"),
        (2, None, D(2024, 1, 1), 1.0, "Completed"),
        (3, 1000, D(2024, 1, 1), 1.0, "Completed"),
    ])
    bad, good = split_schema_violations(df)
    assert sorted(r["reason"] for r in bad.collect()) == ["null CustomerID", "null TransactionID", "null TransactionID"]
    assert [r["TransactionID"] for r in good.collect()] == [3]
    assert good.columns == df.columns


def enriched(spark, rows, cust=CUST):
    return enrich_transactions(clean_transactions(tx(spark, rows)), customers(spark, cust))


def test_monthly_totals(spark):
    df = enriched(spark, [
        (1, 1000, D(2024, 1, 5), 100.0, "Completed"),
        (2, 1000, D(2024, 1, 6), 200.0, "Completed"),
        (3, 1001, D(2024, 2, 5), -50.0, "Refunded"),
        (4, 1001, D(2024, 2, 6), 300.0, "Completed"),
        (5, 1001, D(2024, 3, 1), 10.0, "Completed"),
        (6, 1001, D(2024, 3, 2), None, "Completed"),
        (7, 1001, None, 5.0, "Completed"),
        (8, 1001, D(2024, 4, 1), None, "Completed"),
        (9, 1001, D(2024, 4, 1), 0.1, "Completed"),
        (10, 1001, D(2024, 4, 2), 0.2, "Completed"),
    ])
    rows = [tuple(r) for r in summaries.monthly_region(df).collect()]
    assert rows == [
        ("North", "202401", 2, 300.0, 150.0, 0),
        ("South", None, 1, 5.0, 5.0, 0),
        ("South", "202402", 2, 250.0, 125.0, 1),
        ("South", "202403", 2, 10.0, 10.0, 0),
        ("South", "202404", 3, 0.3, 0.15, 0),
    ]


def test_all_null_amounts_give_null_totals(spark):
    df = enriched(spark, [(1, 1000, D(2024, 1, 5), None, "Completed"), (2, 1000, D(2024, 1, 5), None, "")])
    assert [tuple(r) for r in summaries.monthly_region(df).collect()] == [("North", "202401", 2, None, None, 0)]


def flagged_sample(spark):
    rows = [(i, 1000, D(2024, 1, 1 + i % 3), float(v), "Completed") for i, v in enumerate([10, 20, 30, 40, 50, 1000], 1)]
    rows += [(10, 1001, D(2024, 1, 1), 5.0, "Completed"), (11, 9999, D(2024, 2, 1), None, "Completed")]
    cust = CUST + [(2000, "Nora", "NORTH", None)]
    rows += [(12, 2000, D(2024, 1, 2), 25.0, "Completed")]
    return flag_outliers(enriched(spark, rows, cust), method="discrete", sort=False)


def test_crosstab_zero_fills_and_distribution_orders(spark):
    flagged = flagged_sample(spark)
    cross = {r["Region"]: (r["High"], r["Low"], r["Normal"]) for r in summaries.region_flag_crosstab(flagged).collect()}
    assert cross == {"North": (1, 0, 5), "NORTH": (0, 0, 1), "South": (0, 0, 1), "Unknown": (0, 0, 1)}
    dist = [tuple(r) for r in summaries.flag_distribution(flagged).collect()]
    assert dist == [("Normal", 8), ("High", 1)]


def test_monthly_pivot_shows_standard_regions_only(spark):
    flagged = flagged_sample(spark)
    monthly = summaries.monthly_region(flagged, sort=False)
    rows = [tuple(r) for r in summaries.monthly_pivot(monthly).collect()]
    assert rows == [("202401", 1150.0, 5.0, None, None, None), ("202402", None, None, None, None, None)]


def test_quality_checks_pass_and_fail_on_duplicate_key(spark):
    rows = [(1, 1000, D(2024, 1, 1), 1.0, ""), (2, 1001, D(2024, 1, 2), -1.0, "Completed")]
    for cust, failing in ((CUST, set()), (CUST + [(1000, "A2", "North", None)],
                                            {"flagged_rows_excess", "numtrans_excess", "duplicate_customer_keys"})):
        t = tx(spark, rows)
        c = customers(spark, cust)
        clean = clean_transactions(t)
        enr = enrich_transactions(clean, c)
        out = quality.quality_checks(t, c, clean, enr, summaries.monthly_region(enr, sort=False),
                                     flag_outliers(enr, sort=False))
        result = {r["check"]: (r["observed"], r["passed"]) for r in out.collect()}
        assert len(result) == 10
        assert {k for k, (_, ok) in result.items() if not ok} == failing


def test_duplicate_keys_and_orphans(spark):
    t = tx(spark, [
        (1, 1000, D(2024, 1, 1), 1.0, ""), (2, 1000, D(2024, 1, 3), 2.5, ""),
        (3, 4242, D(2024, 1, 2), None, ""), (4, None, None, 7.0, ""), (5, 4242, D(2024, 2, 2), 3.0, ""),
    ])
    c = customers(spark, CUST + [(1000, "A2", "north", None), (1000, "A3", None, None), (8, "D2", "", None)])
    dups = [tuple(r) for r in quality.duplicate_customer_keys(c, t).collect()]
    assert dups == [(8, 2, 0, 0, 1), (1000, 3, 2, 4, 2)]
    orphans = [tuple(r) for r in quality.orphan_transactions(t, c).collect()]
    assert orphans == [(None, 1, 7.0, None, None), (4242, 2, 3.0, D(2024, 1, 2), D(2024, 2, 2))]


def test_reconcile_monthly(spark):
    left = spark.createDataFrame(
        [("N", "202401", 2, 10.0, 5.0, 0), ("N", None, 1, None, None, 0), ("S", "202401", 1, 1.0, 1.0, 1)],
        schemas.MONTHLY,
    )
    right = spark.createDataFrame(
        [("N", "202401", 2, 10.009, 5.0, 0), ("N", None, 1, None, None, 0), ("E", "202401", 1, 1.0, 1.0, 0)],
        schemas.MONTHLY,
    )
    out = {(r["Region"], r["YearMonth"]): r for r in quality.reconcile_monthly(left, right).collect()}
    assert out[("N", "202401")]["matches"] and abs(out[("N", "202401")]["totalamt_diff"] - 0.009) < 1e-9
    assert out[("N", None)]["matches"]
    assert not out[("S", "202401")]["matches"] and not out[("S", "202401")]["in_right"]
    assert not out[("E", "202401")]["matches"] and out[("E", "202401")]["numtrans_diff"] is None


def test_reconcile_outliers_requires_same_columns(spark):
    flagged = flagged_sample(spark)
    same = quality.reconcile_outliers(flagged, flagged).collect()
    assert all(r["matches"] for r in same)
    with pytest.raises(ValueError, match="OutlierFlag"):
        quality.reconcile_outliers(flagged, flagged.drop("OutlierFlag"))


def test_input_profile_counts(spark):
    c = customers(spark, CUST + [(9, " Zoë ", "", None)])
    rows = {r["column"]: r for r in quality.input_profile({"customers": c}).collect()}
    assert rows["Name"]["n_null"] == 1 and rows["Name"]["n_distinct"] == 4
    assert rows["Name"]["min_length"] == 4 and rows["Name"]["max_length"] == 13
    assert rows["Region"]["n_empty"] == 2 and rows["Region"]["n_null"] == 1
    assert rows["SignupDate"]["n_empty"] is None and rows["SignupDate"]["n_rows"] == 5


def test_materialize_small_cuts_lineage(spark):
    df = spark.range(10).withColumn("x", F.col("id") * 2)
    local = materialize_small(df)
    assert sorted(r["x"] for r in local.collect()) == list(range(0, 20, 2))
    big = materialize_small(df, max_rows=3)
    assert big.count() == 10


def test_refund_share(spark):
    df = enriched(spark, [
        (1, 1000, D(2024, 1, 5), 30.0, "Completed"),
        (2, 1000, D(2024, 1, 6), 10.0, "Refunded"),
        (3, 1000, D(2024, 1, 7), None, "Refunded"),
        (4, 1000, D(2024, 1, 8), 0.1, "REFUNDED"),
        (5, 1001, D(2024, 2, 1), 5.0, "Refunded"),
        (6, 1001, D(2024, 2, 2), -5.0, "Completed"),
        (7, 1001, None, None, "Completed"),
    ])
    assert [tuple(r) for r in summaries.refund_share(df).collect()] == [
        ("North", "202401", 4, 2, 40.1, 10.0, 0.5, 1000 / 4010),
        ("South", None, 1, 0, None, 0.0, 0.0, None),
        ("South", "202402", 2, 1, 0.0, 5.0, 0.5, None),
    ]


def test_region_growth(spark):
    monthly = spark.createDataFrame([
        ("North", "202312", 10.1), ("North", "202401", 10.3), ("North", "202403", None),
        ("North", "202404", 1.0), ("North", "202412", 4.0), ("North", None, 99.0), ("South", "202401", 7.0),
    ], "Region string, YearMonth string, TotalAmt double")
    assert [tuple(r) for r in summaries.region_growth(monthly).collect()] == [
        ("North", "202312", 10.1, None, None, None, None, 10.1),
        ("North", "202401", 10.3, 10.1, 0.2, None, None, 10.3),
        ("North", "202403", None, None, None, None, None, 10.3),
        ("North", "202404", 1.0, None, None, None, None, 11.3),
        ("North", "202412", 4.0, None, None, 10.1, -6.1, 15.3),
        ("South", "202401", 7.0, None, None, None, None, 7.0),
    ]


def test_unique_customers_keeps_one_whole_row(spark):
    stored = customers(spark, [
        (1, "Zoe", "West", None), (1, "Amy", "East", D(2024, 1, 1)), (1, "Amy", None, D(2024, 1, 1)),
        (2, None, "North", D(2024, 1, 1)), (2, "", "East", D(2024, 1, 1)),
        (3, None, None, None), (3, None, None, None),
    ])
    assert sorted(tuple(r) for r in unique_customers(stored).collect()) == [
        (1, "Amy", "East", D(2024, 1, 1)), (2, "", "East", D(2024, 1, 1)), (3, None, None, None)]
