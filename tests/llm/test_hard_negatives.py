"""Hard negatives against scoring all pairs, on small vectors made up for these tests."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from txnscope.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, bucket string"


def brute_force(rows: list[tuple], every: int) -> set[tuple]:
    usable = {k: ([math.floor(256 * float(np.float32(x))) for x in v], label) for k, v, label, _ in rows
              if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for anchor, (a, label) in usable.items():
        if anchor % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(a, v)), k, other) for k, (v, other) in usable.items() if k != anchor)
        for p_score, positive, _ in [s for s in scored if s[2] == label][:5]:
            near = [s for s in scored if s[2] != label and 80 * -p_score <= 100 * -s[0] <= 100 * -p_score][:5]
            out |= {(anchor, positive, n + 1, negative, -p_score, -score) for n, (score, negative, _) in enumerate(near)}
    return out


def made_rows(count: int, spread: float) -> list[tuple]:
    draw = np.random.default_rng(8)
    centres = draw.normal(size=(4, 12))
    vectors = centres[draw.integers(0, 4, count)] + spread * draw.normal(size=(count, 12))
    rows = [(n, [float(np.float32(x)) for x in v], int(draw.integers(0, 3)), "x") for n, v in enumerate(vectors)]
    same = rows[7][1]
    rows += [(count + n, same, n % 2, None) for n in range(40)]
    odd = [None, [], [0.0] * 12, [float("nan")] * 12, [float("inf")] + [0.0] * 11, [None] + [1.0] * 11, [0.5]]
    return rows + [(count + 40 + n, v, 1, None) for n, v in enumerate(odd)] + [(count + 60, same, None, None)]


@pytest.mark.parametrize("spread", [0.05, 1.0])
def test_equals_scoring_all_pairs(spark, monkeypatch, spread):
    monkeypatch.setattr(hard_negatives, "BUCKET_VALUES", 1500)
    monkeypatch.setattr(hard_negatives, "SAMPLE_ROWS", 50)
    rows = made_rows(500, spread)
    found = hard_negatives.mine(spark.createDataFrame(rows, SCHEMA).repartition(3), F.col("vec_id") % 20 == 0)
    assert {tuple(r) for r in found.collect()} == brute_force(rows, 20)


def test_coordinate_ranges_prune_and_lose_nothing():
    rows = [r for r in made_rows(2000, 0.05) if r[1] is not None and len(r[1]) == 12 and None not in r[1] and np.isfinite(r[1]).all()]
    bucket = hard_negatives.Bucket(pa.table({"key": [r[0] for r in rows], "label": [str(r[2]) for r in rows], "vector": [r[1] for r in rows]}))
    scores = bucket.vectors @ bucket.vectors[3]
    least = float(np.sort(scores)[-5])
    kept = bucket.feasible(bucket.vectors[3], least)
    assert kept is None or set(np.flatnonzero(scores >= least)) <= set(kept)
    tight = 0.995 * float(np.sqrt((bucket.vectors[3] ** 2).sum())) * bucket.longest
    kept = bucket.feasible(bucket.vectors[3], tight)
    assert kept is not None and len(kept) < len(rows) / 2 and set(np.flatnonzero(scores >= tight)) <= set(kept)


def test_empty_table(spark):
    assert hard_negatives.mine(spark.createDataFrame([], SCHEMA), F.lit(True)).collect() == []
