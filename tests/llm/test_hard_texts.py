"""Texts made up to be hard for hashing, caching and comparing."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from txnscope.llm import contamination, near_duplicates, repeated_passages, texts, token_files
from txnscope.llm.queries import tokenizer_path


def clashing_words(letters: int = 2048) -> tuple[str, str]:
    """Two words whose polynomial hashes modulo 2**64 are equal for any base: a pattern and its opposite."""
    ones = np.array([n.bit_count() % 2 for n in range(letters)])
    return "".join("ab"[x] for x in ones), "".join("ba"[x] for x in ones)


def test_patterned_words_keep_apart(spark, scratch):
    one, other = clashing_words()
    data = np.frombuffer((one + " " + other).encode(), dtype=np.uint8)
    bounds = np.array([0, len(one) + 1]), np.array([len(one), len(data)])
    assert len(set(texts.PrefixHash(texts.BYTE_KEYS[data]).of(*bounds).tolist())) == 1
    assert len(set(texts.word_keys(data, *bounds).tolist())) == 2

    tail = " ".join(f"w{n}" for n in range(34))
    docs = spark.createDataFrame([(1, f"{one} {tail}"), (2, f"{other} {tail}")], "doc_id long, text string")
    assert [r["n_removed"] for r in repeated_passages.remove_repeated_passages(docs).collect()] == [0, 0]
    short = spark.createDataFrame([(1, one), (2, other), (3, one)], "doc_id long, text string")
    groups = near_duplicates.group_near_duplicates(short).collect()
    assert {r["doc_id"]: r["component_id"] for r in groups} == {1: 1, 2: 2, 3: 1}
    benchmark = spark.createDataFrame([(7, one)], "item_id long, text string")
    found = contamination.report_matches(short, benchmark, "m", keep=["doc_id"]).collect()
    assert {r["doc_id"]: r["m"]["n_hit"] for r in found} == {1: 1, 2: 0, 3: 1}
    token_files.write_token_files(docs, f"{scratch}/tokens", tokenizer_path())
    ids = {r["doc_id"]: r["ids"] for r in token_files.read_token_files(spark, f"{scratch}/tokens", with_ids=True).collect()}
    tokenizer = Tokenizer.from_file(tokenizer_path())
    assert ids == {k: [*tokenizer.encode(t, add_special_tokens=False).ids, 2] for k, t in docs.collect()}


def test_word_keys_do_not_depend_on_blocks(monkeypatch):
    text = " ".join(["ab", "x" * 127, "y" * 128, "z" * 129, "q" * 5000, "ab", "c"] * 5).encode()
    data = np.frombuffer(text, dtype=np.uint8)
    starts, ends, _ = texts.words(data, np.array([0, len(data)]), texts.NOT_SPACE)
    whole = texts.word_keys(data, starts, ends)
    monkeypatch.setattr(texts, "BLOCK_BYTES", 60)
    assert (texts.word_keys(data, starts, ends) == whole).all()
    assert len(set(whole.tolist())) == len(set(text.split()))


def test_token_cache_learns_words_beside_typographic_marks():
    encoder = token_files.PieceEncoder(tokenizer_path())
    words = [f"word{n}" for n in range(50)]
    rows = ["“" + " ".join(np.random.default_rng(n).choice(words, 400)) + "” – end" for n in range(100)]
    ids, first = encoder.encode(pa.array(rows))
    want = [x.ids for x in encoder.tokenizer.encode_batch(rows, add_special_tokens=False)]
    assert [ids[a:b].tolist() for a, b in zip(first, first[1:])] == want
    assert len(encoder.ids) < 2_000


def short_texts(count: int) -> list[str]:
    """Made-up notices: six shared opening words and six of their own, so no two are similar; every 50th has a near copy."""
    rows = [f"this is an automatic notice about order{n} item{n} size{n} price{n} place{n} day{n} hour{n} desk{n} team{n} city{n}" for n in range(count)]
    return rows + [f"{rows[n]} end" for n in range(0, count, 50)]


def test_many_texts_with_a_common_opening_branch(spark, monkeypatch):
    seen = []
    below = near_duplicates._children
    monkeypatch.setattr(near_duplicates, "_children", lambda *args: seen.append(1) or below(*args))
    rows = list(enumerate(short_texts(2000)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    groups = near_duplicates.group_near_duplicates(docs, shingle_words=1, node_work=200_000).where(F.col("doc_id") != F.col("component_id"))
    assert {r["doc_id"]: r["component_id"] for r in groups.collect()} == {2000 + n: 50 * n for n in range(40)}
    assert seen
