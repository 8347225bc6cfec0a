"""Jobs whose quartiles come from the sketch: the answer is any value within
the rank bound, so they are checked against the bound, not a fixed value."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from txnscope.functions import classify_fences
from txnscope.plans import queries as q


def rank_errors(enriched, stats):
    """Per region: n and the rank distance of each quartile from its target."""
    s = stats.select("Region", F.col("Q1").alias("a1"), F.col("Q3").alias("a3"))
    j = enriched.join(F.broadcast(s), "Region")
    counts = j.groupBy("Region").agg(
        F.count("Amount").alias("n"),
        F.count_if(F.col("Amount") < F.col("a1")).alias("lt1"), F.count_if(F.col("Amount") <= F.col("a1")).alias("le1"),
        F.count_if(F.col("Amount") < F.col("a3")).alias("lt3"), F.count_if(F.col("Amount") <= F.col("a3")).alias("le3"),
    )
    out = {}
    for r in counts.collect():
        n = r["n"]
        errs = []
        for num, lt, le in ((1, r["lt1"], r["le1"]), (3, r["lt3"], r["le3"])):
            target = max(1, -(-n * num // 4))
            errs.append(max(0, lt + 1 - target, target - le) if n else 0)
        out[r["Region"]] = (n, errs)
    return out


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_region_stats_approx_within_bound(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    enriched = q.enrich_transactions(spark, data_dir)
    stats = q.region_stats_approx(spark, data_dir)
    assert stats.columns == ["Region", "Q1", "Q3", "IQR"]
    assert stats.count() == enriched.select("Region").distinct().count()
    for region, (n, errs) in rank_errors(enriched, stats).items():
        assert all(e <= n // 10000 for e in errs), region
    assert stats.where(F.col("IQR") != F.col("Q3") - F.col("Q1")).isEmpty()


@pytest.mark.parametrize("name", ["flag_outliers", "full_run"])
def test_sketch_flags_follow_their_quartiles(spark, odd_dir, name):
    out = getattr(q, name)(spark, odd_dir)
    enriched = q.enrich_transactions(spark, odd_dir)
    rows = out.collect()
    assert len(rows) == enriched.count()
    stats = out.groupBy("Region").agg(
        F.countDistinct("Q1", "Q3").alias("k"), F.first("Q1").alias("Q1"), F.first("Q3").alias("Q3")
    )
    assert stats.where(F.col("k") > 1).isEmpty()
    for region, (n, errs) in rank_errors(enriched, stats).items():
        assert all(e <= n // 10000 for e in errs), region
    recomputed = out.select(classify_fences().alias("f"), "OutlierFlag").where(F.col("f") != F.col("OutlierFlag"))
    assert recomputed.isEmpty()
    keys = [(r["Region"], -(r["Amount"] if r["Amount"] is not None else float("-inf")),
             r["TransactionID"], r["LoadedAt"]) for r in rows]
    assert keys == sorted(keys)
    assert_same_rows([tuple(r)[:13] for r in rows], [tuple(r) for r in enriched.collect()])


def test_sketch_rank_error_reports_true_distance(spark, odd_dir):
    out = q.sketch_rank_error(spark, odd_dir)
    enriched = q.enrich_transactions(spark, odd_dir)
    stats = out.select("Region", F.col("Q1_approx").alias("Q1"), F.col("Q3_approx").alias("Q3"))
    truth = rank_errors(enriched, stats)
    for r in out.collect():
        n, errs = truth[r["Region"]]
        assert r["n"] == n
        if n:
            assert [r["q1_rank_error"], r["q3_rank_error"]] == errs
            assert r["q1_rank_error"] <= n // 10000
