"""Each text operator against a brute-force version, on small rows made up for these tests."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from txnscope.llm import contamination, language_fit, mixing, near_duplicates, pseudonyms, quality_model, repeated_bytes, repeated_passages, shared_windows, token_files, toxicity
from txnscope.llm.queries import tokenizer_path

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
VOCABULARY = [f"w{n}" for n in range(60)] + ["Über", "niño", "the", "of"]


def prose(seed: int, count: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(VOCABULARY, count))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made-up documents: prose, copies, near copies, repeats, nulls, empty and very long texts."""
    base = prose(1, 120)
    near = base.split()
    near[60] = "changed"
    texts = [base, base, " ".join(near), base + " tail", "x " * 90, "ab" * 200, None, "", " \n\t", "one", "one two",
             prose(2, 40) + "\n" + base[:400], prose(3, 20_000), "line a\nline a\n\nline b", prose(4, 300), prose(4, 299)]
    return [(n * 3, t, "en" if n % 3 else None, f"s{n % 4}" if n % 5 else None, "kept") for n, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, score string").repartition(3).cache()


def test_decontamination_finds_every_window(spark, docs, rows):
    items = [(1, " ".join(prose(1, 120).split()[30:50])), (2, "ONE, two"), (3, None), (4, ""), (5, "not there at all")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    words = {k: word.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) for k, t, *_ in rows}
    windows = {}
    for item, text in items:
        own = word.findall((text or "").lower())
        size = min(10, len(own))
        for at in range(len(own) - size + 1 if size else 0):
            windows.setdefault(tuple(own[at: at + size]), set()).add(str(item))
    for block in (contamination.BLOCK_BYTES, 60):
        found = {r["doc_id"]: r["m"] for r in contamination.report_matches(docs, benchmark, "m", keep=["doc_id"], block_bytes=block).collect()}
        for key, own in words.items():
            hit, seen = set(), set()
            for size in {len(w) for w in windows}:
                for at in range(len(own) - size + 1):
                    if items_ := windows.get(tuple(own[at: at + size])):
                        hit.update(range(at, at + size))
                        seen |= items_
            assert (found[key]["n_words"], found[key]["n_hit"], set(found[key]["items"])) == (len(own), len(hit), seen)
    clean = contamination.remove_contaminated(docs, benchmark)
    assert clean.columns == docs.columns and 0 < clean.count() < len(rows)


def test_mix_meets_its_targets(docs, rows):
    plan = mixing.plan_mix(docs, block_words=8, shard_words=5_000)
    got = plan.collect()
    assert len(got) == len(rows) and sorted(got) == sorted(mixing.plan_mix(docs, block_words=8, shard_words=5_000).collect())
    assert all(0 <= r["taken"] <= 2 * r["size"] for r in got)
    taken = Counter()
    sources = {k: s for k, _, _, s, _ in rows}
    for r in got:
        taken[sources[r["key"]]] += r["taken"]
    for r in got:
        assert abs(taken[sources[r["key"]]] - r["target"]) <= 16
    assert abs(sum({sources[r["key"]]: r["target"] for r in got}.values()) - 1.5 * sum(r["size"] for r in got)) < 1
    mixed = mixing.mix_sources(docs, block_words=8, shard_words=5_000)
    assert mixed.columns == docs.columns
    assert mixed.select(F.sum(mixing.word_count("text"))).first()[0] == sum(r["taken"] for r in got)


def test_apportionment_gives_seats_by_highest_quotient(spark):
    claims = {"a": 530, "b": 240, "c": 160, "d": 60, "e": 10, "f": 0}
    parties = spark.createDataFrame(list(claims.items()), "name string, votes long")
    for seats in (0, 1, 3, 7, 40):
        got = {r["name"]: r["quota"] for r in mixing.apportion(parties, "votes", F.lit(seats), [], ["name"]).collect()}
        best = sorted(((v / (2 * k + 1), n) for n, v in claims.items() for k in range(seats)), key=lambda x: (-x[0], x[1]))[:seats]
        assert got == {n: sum(w == n for _, w in best) for n in claims}


def test_repeated_bytes_against_a_set_of_strings(docs, rows):
    seen, want = set(), {}
    for key, text, *_ in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        gone = np.zeros(len(data), dtype=bool)
        for at in range(len(data) - 99):
            if data[at: at + 100] in seen:
                gone[at: at + 100] = True
            seen.add(data[at: at + 100])
        want[key] = (len(data), int(gone.sum()), np.frombuffer(data, np.uint8)[~gone].tobytes())
    for size in (4_000_000, 3_000):
        got = repeated_bytes.remove_repeated_bytes(docs, shard_bytes=size).collect()
        assert {r["doc_id"]: (r["n_bytes"], r["n_removed"], bytes(r["kept"])) for r in got} == want


def test_suffixes_are_sorted_by_their_text():
    from txnscope.llm import texts

    data = np.random.default_rng(3).integers(97, 99, 600).astype(np.uint8)
    starts = np.arange(0, 500, 3)
    sizes = np.full(len(starts), 40) + starts % 5
    order = repeated_bytes.SuffixSorter(data, texts.PrefixHash(texts.BYTE_KEYS[data])).sort(starts, sizes, np.zeros(len(starts)))
    suffix = [bytes(data[a: a + n]) for a, n in zip(starts, sizes)]
    assert [suffix[n] for n in order] == sorted(suffix)


def test_repeated_passages_against_a_count_of_windows(docs, rows):
    words = {k: SPACED.findall(t or "") for k, t, *_ in rows}
    count = Counter(tuple(w[a: a + 35]) for w in words.values() for a in range(len(w) - 34))
    want = {}
    for key, own in words.items():
        gone = {n for a in range(len(own) - 34) if count[tuple(own[a: a + 35])] > 1 for n in range(a, a + 35)}
        want[key] = (len(own), len(gone), " ".join(w for n, w in enumerate(own) if n not in gone))
    got = repeated_passages.remove_repeated_passages(docs).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept"]) for r in got} == want
    for r in got:
        gone = [n for a, b in zip(r["spans"][::2], r["spans"][1::2]) for n in range(a, b)]
        assert " ".join(w for n, w in enumerate(words[r["doc_id"]]) if n not in set(gone)) == r["kept"]


def test_passages_compact_to_paths_that_end_where_texts_part(spark):
    # Arcs a to e of made-up texts: b-c always follow each other, d also stands alone, e stands once.
    walks = {1: "abcd", 2: "bcd", 3: "xd", 4: "abcde"}
    arcs = [(doc, at, 1, ord(name), ord(walk[at - 1]) if at else 0) for doc, walk in walks.items() for at, name in enumerate(walk)]
    paths = repeated_passages.compacted_paths(spark.createDataFrame(arcs, "doc long, start int, windows int, arc long, before long"))
    found = sorted((r["doc"], walks[r["doc"]][r["start"]: r["start"] + r["windows"]]) for r in paths.collect())
    assert found == [(1, "a"), (1, "bc"), (1, "d"), (2, "bc"), (2, "d"), (3, "d"), (4, "a"), (4, "bc"), (4, "d")]


def test_passages_with_repeated_and_missing_keys(spark):
    text, other = prose(31, 70), prose(32, 70)
    rows = [(1, text), (1, text), (None, other), (None, other), (2, prose(33, 70)), (None, None)]
    got = repeated_passages.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(((r["doc_id"], r["n_words"], r["n_removed"]) for r in got), key=repr) == sorted(
        [(1, 70, 70), (1, 70, 70), (None, 70, 70), (None, 70, 70), (2, 70, 0), (None, 0, 0)], key=repr)
    assert repeated_passages.remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_a_common_line_is_sent_once_by_each_shard():
    from txnscope.llm import texts

    line = prose(20, 20).encode()
    own = [prose(100 + n, 30).encode() + line + prose(500 + n, 30).encode() for n in range(200)]
    data, first = np.frombuffer(b"".join(own), dtype=np.uint8), np.cumsum([0, *map(len, own)])
    shard = shared_windows.Shard.of(texts.PrefixHash(texts.BYTE_KEYS[data]), first, 100, 52)
    assert np.unique(shard.paths.grams[shard.firsts], return_counts=True)[1].max() > 20
    sent = shared_windows.sent_paths(shard, 0, 1).to_pylist()
    assert [len(r["keys"]) - len(set(r["keys"])) for r in sent] == [0, 0]


@pytest.mark.parametrize("leaf", [near_duplicates.LEAF_SHINGLES, 200])
def test_near_duplicates_against_all_pairs(docs, rows, leaf):
    sets = {}
    for key, text, *_ in rows:
        own = SPACED.findall((text or "").lower())
        sets[key] = {tuple(own[a: a + 5]) for a in range(max(len(own) - 4, min(1, len(own))))}
    group = {k: k for k in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    got = near_duplicates.group_near_duplicates(docs, leaf_shingles=leaf).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == {k: (len(sets[k]), group[k]) for k in sets}
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(group.values()))


def near_copies(words: list[str], count: int, seed: int) -> list[str]:
    """Made-up copies of 100 words with 5 changed in each, so that any two overlap by at least 90 of 110."""
    draw = np.random.default_rng(seed)
    copies = [list(words) for _ in range(count)]
    for number, copy in enumerate(copies):
        for at in draw.choice(100, 5, replace=False):
            copy[at] = f"new{seed}x{number}x{at}"
    return [" ".join(copy) for copy in copies]


def test_near_duplicates_in_overfull_nodes(spark):
    shared = [f"shared{n}" for n in range(60)]
    many = near_copies([f"w{n}" for n in range(100)], 3000, 0)
    pairs = [text for n in range(1, 301) for text in near_copies(shared + [f"own{n}x{m}" for m in range(40)], 2, n)]
    rows = list(enumerate(many + pairs))
    got = near_duplicates.group_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), shingle_words=1, leaf_shingles=4000).collect()
    want = {n: 0 if n < 3000 else n - n % 2 for n, _ in rows}
    assert {r["doc_id"]: r["component_id"] for r in got} == want


def test_near_duplicates_with_repeated_and_missing_keys(spark):
    text, other, third = prose(11, 80), prose(12, 80), prose(13, 80)
    rows = [(1, text), (2, text + " tail"), (2, other), (3, third), (3, third), (None, other), (None, "no copy"), (None, None), (None, None)]
    kept = near_duplicates.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    want = [(1, text), (2, other), (3, third), (None, "no copy"), (None, None), (None, None)]
    assert sorted(map(tuple, kept), key=repr) == sorted(want, key=repr)


def test_token_files_hold_what_the_tokenizer_gives(spark, docs, rows, scratch):
    from tokenizers import Tokenizer

    odd = [(-1, "a  b  c 　d\n\n e's ...!? ok", None, None, None), (None, "no key", None, None, None)]
    more = docs.union(spark.createDataFrame(odd, docs.schema))
    folder = os.path.join(scratch, "tokens")
    token_files.write_token_files(more, folder, tokenizer_path())
    got = token_files.read_token_files(spark, folder, with_ids=True).orderBy("start").collect()
    tokenizer, start = Tokenizer.from_file(tokenizer_path()), 0
    for r, (key, text, *_) in zip(got, sorted(rows + odd, key=lambda r: (r[0] is not None, r[0] or 0)), strict=True):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert (r["doc_id"], r["start"], r["n_tokens"], r["ids"]) == (key, start, len(ids), ids)
        assert r["ids_crc32"] == zlib.crc32(np.array(ids, dtype="<u4").tobytes())
        start += len(ids)


def test_measures_of_texts(docs, rows):
    got = {r["doc_id"]: r for r in language_fit.measure(docs).collect()}
    for key, text, *_ in rows:
        own = SPACED.findall(text or "")
        windows = [tuple(own[a: a + 3]) for a in range(len(own) - 2)]
        count = Counter(windows)
        repeated = {n for a, w in enumerate(windows) if count[w] > 1 for n in range(a, a + 3)}
        lines = [x for x in (text or "").split("\n") if SPACED.search(x)]
        r = got[key]
        assert (r["n_words"], r["word_chars"], r["n_dup_lines"], r["n_repeat_words"]) == (len(own), sum(map(len, own)), len(lines) - len(set(lines)), len(repeated))
    assert language_fit.keep_good_texts(docs).columns == docs.columns


def test_divergence_is_zero_for_equal_and_one_for_disjoint(spark):
    r = spark.range(1).select(*(language_fit.divergence(F.array(*map(F.lit, a)), F.array(*map(F.lit, b))).alias(n) for n, a, b in (("same", (1, 2), (2, 4)), ("apart", (1, 0), (0, 3))))).first()
    assert r["same"] == pytest.approx(0, abs=1e-9) and r["apart"] == pytest.approx(1)


def test_pseudonyms_keep_format_and_link_equal_values(spark):
    # Invented personal data.
    text = "card 4337166598464399, bad 4337166598464398, +1 (988) 555-2485, bob.42@mail.example, 10.20.30.40, 2024-02-29, 2024-02-30"
    made = spark.createDataFrame([(1, text), (2, text), (3, None), (4, "plain 12 text")], "id int, text string")
    got = {r["id"]: r for r in pseudonyms.replace_identifiers(made, "k").collect()}
    assert got[1]["text"] == got[2]["text"] and got[1]["n_replaced"] == 5
    assert (got[3]["text"], got[4]["text"]) == (None, "plain 12 text")
    card = re.search(r"card (\d{16})", got[1]["text"])[1]
    assert sum(sum(divmod(int(c) * (1 + n % 2), 10)) for n, c in enumerate(reversed(card))) % 10 == 0
    for value in ("4337166598464399", "555-2485", "bob.42", "10.20.30.40", "2024-02-29"):
        assert value not in got[1]["text"]
    assert "4337166598464398" in got[1]["text"] and "2024-02-30" in got[1]["text"]


def test_number_permutation_is_one_to_one(spark):
    numbers = spark.range(12 * 35).select(pseudonyms.permute_number(F.col("id"), 12, 35, "k").alias("n"))
    assert sorted(r["n"] for r in numbers.collect()) == list(range(12 * 35))


def test_classifiers_on_held_out_texts(spark):
    # Made-up labels: one word is "toxic", and marks between words are "low quality".
    texts = [(n, prose(n, 60) + (f" grubbo {prose(n + 7, 5)}" * 3 if n % 3 == 0 else ""), int(n % 3 == 0), n) for n in range(400)]
    texts = [(k, t.replace(" ", " | ") if k % 4 == 0 else t, x, int(k % 4 != 0)) for k, t, x, _ in texts]
    table = spark.createDataFrame(texts, "doc_id long, text string, toxic int, quality int")
    train, empty = table.where("doc_id < 300"), spark.createDataFrame([(-1, None), (-2, "")], "doc_id long, text string")
    tested = table.where("doc_id >= 300").select("doc_id", "text").union(empty)
    field = toxicity.train(table, train, parts=2)
    weights = quality_model.train(table, train, parts=2)
    toxic = {r["doc_id"]: r["t"]["score"] for r in toxicity.find_toxic_spans(tested, field, "t").collect()}
    good = {r["doc_id"]: r["score"] for r in quality_model.score(tested, weights).collect()}
    held = [t for t in texts if t[0] >= 300]
    assert np.mean([(toxic[k] >= 0.5) == x for k, _, x, _ in held]) > 0.95
    assert np.mean([(good[k] >= 0.5) == q for k, _, _, q in held]) > 0.95
    assert toxic[-1] == toxic[-2] == 0 and 0 <= good[-1] == good[-2] <= 1


def test_empty_tables(spark, docs, scratch):
    none = docs.limit(0)
    labels = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    assert contamination.report_matches(none, none.select("text", F.col("doc_id").alias("item_id")), "m").count() == 0
    assert mixing.mix_sources(none).count() == near_duplicates.group_near_duplicates(none).count() == 0
    assert repeated_bytes.remove_repeated_bytes(none).count() == repeated_passages.remove_repeated_passages(none).count() == 0
    assert language_fit.keep_good_texts(none).count() == pseudonyms.replace_identifiers(none, "k").count() == 0
    assert toxicity.find_toxic_spans(none, toxicity.train(none, labels), "t").count() == 0
    assert quality_model.score(none, quality_model.train(none, labels)).count() == 0
    folder = os.path.join(scratch, "none")
    token_files.write_token_files(none, folder, tokenizer_path())
    assert token_files.read_token_files(spark, folder).count() == 0
