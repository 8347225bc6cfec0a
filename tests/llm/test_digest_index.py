"""Exact repeats against a plain dictionary, on small rows made up for these tests."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from txnscope.llm import digest_index

TEXTS = ["a", "a", "b", "A", "a ", None, "", "é", "é", "long " * 50_000, "long " * 50_000, "c"] + ["copied"] * 300


def sha(text: str | None) -> bytes:
    return hashlib.sha256((text or "").encode()).digest()


def expected(rows: list[tuple]) -> dict:
    groups: dict[bytes, list] = {}
    for key, text in rows:
        groups.setdefault(sha(text), []).append(key)
    return {key: (sha(text), max(groups[sha(text)]), len(groups[sha(text)])) for key, text in rows}


def answer(frame) -> dict:
    return {r["doc_id"]: (bytes(r["digest"]), r["winner"], r["copies"]) for r in frame.collect()}


def test_largest_key_of_equal_texts_stays(spark, scratch):
    rows = [(n * 7 % 1009, text) for n, text in enumerate(TEXTS)]
    docs = spark.createDataFrame([(k, t, "x", 1) for k, t in rows], "doc_id long, text string, digest string, bucket int").repartition(5)
    assert answer(digest_index.find_repeats(docs, f"{scratch}/index")) == expected(rows)


def test_texts_outside_the_history_are_grouped_among_themselves(spark, scratch):
    old = [(1, "a"), (2, "a"), (3, "b")]
    new = [(10, "a"), (11, "new"), (12, "new"), (13, "other"), (14, None)]
    schema = "doc_id long, text string"
    history = digest_index.build_index(digest_index.text_digests(spark.createDataFrame(old, schema)), f"{scratch}/old")
    found = answer(digest_index.find_repeats(spark.createDataFrame(new, schema), f"{scratch}/new", history))
    assert found == expected(new) | {10: (sha("a"), 2, 2)}


@pytest.mark.parametrize("with_history", [False, True])
def test_empty_table(spark, scratch, with_history):
    docs = spark.createDataFrame([], "doc_id long, text string")
    history = digest_index.build_index(digest_index.text_digests(docs), f"{scratch}/old") if with_history else None
    assert digest_index.find_repeats(docs, f"{scratch}/new", history).collect() == []


def test_many_buckets_and_string_keys(spark, scratch, monkeypatch):
    monkeypatch.setattr(digest_index, "BUCKET_TEXTS", 20)
    rows = [(f"k{n:04d}", text) for n, text in enumerate(TEXTS + [str(n) for n in range(500)])]
    assert answer(digest_index.find_repeats(spark.createDataFrame(rows, "doc_id string, text string"), f"{scratch}/index")) == expected(rows)


def test_hash_is_perfect_and_minimal():
    lanes = np.random.default_rng(4).integers(0, 2**63, (5000, 4)).astype(np.uint64)
    lanes[1, :3] = lanes[0, :3]  # two keys that only their last lane tells apart
    levels = digest_index.hash_levels(lanes)
    assert sorted(digest_index.slots(lanes, levels)) == list(range(5000))
