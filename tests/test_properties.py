"""Properties: answers do not depend on partitioning, and exact quartiles
equal a brute-force computation on arbitrary small inputs."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.compare import assert_same_rows
from tests.test_quantiles import SCHEMA, brute
from txnscope.operators.quantiles import exact_quartiles
from txnscope.plans import queries as q


def test_answers_do_not_depend_on_shuffle_partitions(spark, odd_dir):
    jobs = [q.monthly_region, q.region_stats_discrete, q.region_stats_linear, q.outlier_summary, q.dedup_transactions]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    answers = {}
    try:
        for n in ("1", "7", "64"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            answers[n] = [[tuple(r) for r in job(spark, odd_dir).collect()] for job in jobs]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    for i, job in enumerate(jobs):
        ordered = job is not q.dedup_transactions
        assert_same_rows(answers["7"][i], answers["1"][i], ordered=ordered)
        assert_same_rows(answers["64"][i], answers["1"][i], ordered=ordered)


amounts = st.one_of(
    st.none(),
    st.integers(min_value=-5000, max_value=5000).map(lambda c: c / 100),
    st.sampled_from([0.0, 1.0, 1.0, -1.0, 1e6]),
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    groups=st.dictionaries(st.sampled_from(["A", "B", "", " a"]), st.lists(amounts, min_size=1, max_size=60),
                           min_size=1, max_size=4),
    limit=st.sampled_from([1, 2, 5, 1000]),
    buckets=st.sampled_from([2, 3, 16]),
)
def test_exact_quartiles_match_brute_force(spark, groups, limit, buckets):
    rows = [(i, g, v) for i, (g, v) in enumerate((g, v) for g, vs in groups.items() for v in vs)]
    df = spark.createDataFrame(rows, SCHEMA)
    out = exact_quartiles(df, "Region", "Amount", methods=("discrete", "linear", "averaged"),
                          bucket_count=buckets, candidate_limit=limit)
    for method, stats in out.items():
        got = {r["Region"]: (r["Q1"], r["Q3"]) for r in stats.collect()}
        assert set(got) == set(groups)
        for g, vs in groups.items():
            vals = [v for v in vs if v is not None]
            for idx, p in ((0, 0.25), (1, 0.75)):
                want = brute(vals, p, method)
                have = got[g][idx]
                if want is None:
                    assert have is None
                else:
                    assert math.isclose(have, want, rel_tol=1e-12, abs_tol=1e-9), (method, g, p, have, want)
