"""Quartile definitions, fences and the distributed selection behind them."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import types as T

from txnscope.operators.outliers import attach_fences
from txnscope.operators import quantiles
from txnscope.operators.quantiles import approx_quartiles, exact_quartiles, group_quartiles, rank_error

SCHEMA = T.StructType([
    T.StructField("TransactionID", T.LongType()),
    T.StructField("Region", T.StringType()),
    T.StructField("Amount", T.DoubleType()),
])


def frame(spark, groups: dict[str, list]):
    rows, i = [], 0
    for region, values in groups.items():
        for v in values:
            i += 1
            rows.append((i, region, None if v is None else float(v)))
    return spark.createDataFrame(rows, SCHEMA)


def brute(values: list[float], p: float, method: str):
    """Sample quantile types 1, 7 and 2 of Hyndman and Fan, from a sorted list."""
    xs = sorted(values, key=lambda v: (math.isnan(v), v))
    n = len(xs)
    if n == 0:
        return None
    if method == "discrete":
        return xs[max(1, math.ceil(p * n)) - 1]
    if method == "linear":
        h = 1 + p * (n - 1)
        j = math.floor(h)
        return xs[j - 1] if j >= n else xs[j - 1] + (h - j) * (xs[j] - xs[j - 1])
    pn = p * n
    if pn == int(pn) and 1 <= pn < n:
        j = int(pn)
        return (xs[j - 1] + xs[j]) / 2
    return xs[max(1, math.ceil(pn)) - 1]


def stats_of(spark, df, method, **options):
    out = group_quartiles(df, "Region", "Amount", method=method, **options)
    return {r["Region"]: (r["Q1"], r["Q3"], r["IQR"]) for r in out.collect()}


@pytest.mark.parametrize(
    "values, method, q1, q3",
    [
        ([10, 20, 30, 40], "discrete", 10, 30),
        ([10, 20, 30, 40], "linear", 17.5, 32.5),
        ([10, 20, 30, 40], "averaged", 15, 35),
        ([10, 20, 30, 40, 50, 1000], "discrete", 20, 50),
        ([10, 20, 30, 40, 50, 1000], "linear", 22.5, 47.5),
        ([10, 20, 30, 40, 50, 1000], "averaged", 20, 50),
        ([5], "discrete", 5, 5),
        ([5], "linear", 5, 5),
        ([5], "averaged", 5, 5),
    ],
)
def test_definitions(spark, values, method, q1, q3):
    got = stats_of(spark, frame(spark, {"R": values}), method)["R"]
    assert got == (q1, q3, q3 - q1)


def test_groups_without_amounts_get_nulls(spark):
    df = frame(spark, {"Empty": [None, None], "Full": [1, 2, 3, None]})
    for method in ("approx", "discrete", "linear", "averaged"):
        stats = stats_of(spark, df, method)
        assert stats["Empty"] == (None, None, None)
        assert stats["Full"][0] is not None


def flags(spark, values, method):
    df = frame(spark, {"R": values})
    stats = group_quartiles(df, "Region", "Amount", method=method)
    out = attach_fences(df, stats)
    return {r["TransactionID"]: r["OutlierFlag"] for r in out.collect()}


def test_fences_are_strict(spark):
    got = flags(spark, [-40, 20, 30, 40, 50, 60, 70, 120], "discrete")
    assert set(got.values()) == {"Normal"}
    got = flags(spark, [-40.01, 20, 30, 40, 50, 60, 70, 120.01], "discrete")
    assert got[1] == "Low" and got[8] == "High"
    assert sum(v == "Normal" for v in got.values()) == 6


def test_definition_changes_flag(spark):
    assert flags(spark, [10, 20, 30, 40, 50, 60, 70, 118], "linear")[8] == "High"
    assert flags(spark, [10, 20, 30, 40, 50, 60, 70, 118], "discrete")[8] == "Normal"
    assert flags(spark, [10, 20, 30, 40, 50, 60, 70, 122], "averaged")[8] == "Normal"
    assert flags(spark, [10, 20, 30, 40, 50, 60, 70, 122], "discrete")[8] == "High"


def test_zero_iqr_one_row_and_nulls(spark):
    assert flags(spark, [5, 5, 5, 5, 6], "discrete")[5] == "High"
    assert flags(spark, [5], "discrete") == {1: "Normal"}
    assert set(flags(spark, [None, None], "discrete").values()) == {"Normal"}
    got = flags(spark, [10, None, 20, 30, 40, 50, 1000], "discrete")
    assert got[2] == "Normal" and got[7] == "High"


def test_reference_example_flags_only_the_spike(spark):
    got = flags(spark, [10, 20, 30, 40, 50, 1000], "approx")
    assert [k for k, v in got.items() if v != "Normal"] == [6]


def random_groups(seed: int) -> dict[str, list]:
    rnd = random.Random(seed)
    groups = {
        "wide": [round(rnd.gauss(200, 600), 2) for _ in range(3000)],
        "ties": [rnd.choice([1.0, 2.0, 2.0, 3.0]) for _ in range(500)],
        "spiky": [round(rnd.expovariate(0.01), 2) * (1000 if rnd.random() < 0.01 else 1) for _ in range(1500)],
        "tiny": [7.0],
        "pair": [1.0, 2.0],
        "specials": [1.0, 2.0, float("inf"), float("-inf"), float("nan"), 3.0, float("inf")] * 20,
    }
    groups["wide"] += [None] * 10
    return groups


@pytest.mark.parametrize("method", ["discrete", "linear", "averaged"])
def test_selection_passes_match_brute_force(spark, method):
    """A tiny candidate limit forces several histogram passes per rank."""
    groups = random_groups(7)
    df = frame(spark, groups)
    got = stats_of(spark, df, method, bucket_count=4, candidate_limit=3)
    for region, values in groups.items():
        vals = [v for v in values if v is not None]
        for idx, p in ((0, 0.25), (1, 0.75)):
            want = brute(vals, p, method)
            have = got[region][idx]
            if want is None or (isinstance(want, float) and math.isnan(want)):
                assert have is None or math.isnan(have), (region, p)
            elif math.isinf(want):
                assert have == want, (region, p)
            else:
                assert math.isclose(have, want, rel_tol=1e-12, abs_tol=1e-9), (region, p, have, want)


def test_all_methods_share_one_run(spark):
    df = frame(spark, random_groups(3))
    out = exact_quartiles(df, "Region", "Amount", methods=("discrete", "linear", "averaged"))
    assert set(out) == {"discrete", "linear", "averaged"}
    for m, stats in out.items():
        assert stats.columns == ["Region", "Q1", "Q3", "IQR"]
        assert stats.count() == 6


def test_sketch_rank_error_within_bound(spark):
    df = frame(spark, random_groups(11))
    rows = rank_error(df, "Region", "Amount", accuracy=100).collect()
    for r in rows:
        if r["n"] == 0:
            continue
        bound = r["n"] // 100
        assert 0 <= r["q1_rank_error"] <= bound
        assert 0 <= r["q3_rank_error"] <= bound


def test_sketch_is_exact_below_accuracy(spark):
    groups = {k: v for k, v in random_groups(5).items() if k in ("wide", "ties", "tiny", "pair")}
    df = frame(spark, groups)
    approx = {r["Region"]: (r["Q1"], r["Q3"]) for r in approx_quartiles(df).collect()}
    exact = stats_of(spark, df, "discrete")
    for region in groups:
        assert approx[region] == exact[region][:2]


def positions(values: list[float], x: float) -> tuple[int, int]:
    """First and last 1-based position that ``x`` holds among sorted values."""
    xs = sorted(values)
    return sum(v < x for v in xs) + 1, sum(v <= x for v in xs)


@pytest.mark.parametrize("accuracy", [10, 100, 100000])
@pytest.mark.parametrize("density", [4096, 0.01])
def test_approximate_quartiles_stay_within_rank_bound(spark, monkeypatch, accuracy, density):
    monkeypatch.setattr(quantiles, "RANGE_DENSITY", density)
    groups = {k: v for k, v in random_groups(13).items() if k != "specials"}
    df = frame(spark, groups)
    out = group_quartiles(df, "Region", "Amount", method="approx", accuracy=accuracy, bucket_count=4)
    got = {r["Region"]: (r["Q1"], r["Q3"]) for r in out.collect()}
    for region, values in groups.items():
        vals = [v for v in values if v is not None]
        n = len(vals)
        for q, num in zip(got[region], (1, 3)):
            assert q in vals
            target = max(1, -(-n * num // 4))
            first, last = positions(vals, q)
            assert max(0, first - target, target - last) <= n // accuracy, (region, num, q)
        if n < accuracy:
            assert got[region] == (brute(vals, 0.25, "discrete"), brute(vals, 0.75, "discrete"))


def test_approximate_quartiles_do_not_depend_on_storage(spark, scratch):
    df = frame(spark, {k: v for k, v in random_groups(17).items() if k != "specials"})
    answers = []
    for parts in (1, 24):
        path = f"{scratch}/{parts}"
        df.repartition(parts).write.parquet(path)
        answers.append({r["Region"]: tuple(r)[1:] for r in approx_quartiles(spark.read.parquet(path), accuracy=10).collect()})
    assert answers[0] == answers[1]
