"""Exact repeats of texts, found in an index of every distinct text seen so far.

A minimal perfect hash gives each distinct SHA-256 digest of the history a slot of its
own, without gaps.  The slot holds the whole digest, the key of the text that stays and
the number of its copies.  A lookup compares all bytes of the digest in the slot, so a
text that the history lacks is never taken for one that it holds.

Digests are dealt to buckets of bounded size with one file each, in a folder that every
executor reaches.  Rows are looked up in order of bucket and key, in tasks of even size, so
a text with very many copies is spread over as many tasks as its rows need.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, functions as F

from txnscope.llm import texts
from txnscope.llm.stored import checkpoint
from txnscope.llm.token_files import as_uri

BUCKET_TEXTS = 250_000


@dataclass(frozen=True)
class DigestIndex:
    """Where an index lies: its folder, and the file of each bucket (one for every 250,000 rows of history)."""

    folder: str
    buckets: int
    files: dict[int, str]


def text_digests(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Stored rows (key, digest): the SHA-256 digest of each text's UTF-8 bytes; null counts as empty."""
    digest = F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")).cast("binary"), 256))
    return checkpoint(docs.select(F.col(key).alias("key"), digest.alias("digest")))


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("digest"), F.lit(buckets)).cast("int")


def _lanes(digests: pa.Array) -> np.ndarray:
    """Digests as rows of four 64-bit numbers."""
    joined = b"".join(digests.to_pylist())
    return np.frombuffer(joined, dtype="<u8").reshape(-1, 4)


def _place(lanes: np.ndarray, level: int, size: int) -> np.ndarray:
    return (texts.mix(lanes[:, level % 4] + np.uint64(level)) % np.uint64(size)).astype(np.int64)


def hash_levels(lanes: np.ndarray) -> list[np.ndarray]:
    """Bit tables of a minimal perfect hash: each level marks the places that one key alone falls on.

    Keys that share a place go on to the next level, until all are placed.
    """
    levels, left = [], np.arange(len(lanes))
    while len(left):
        at = _place(lanes[left], len(levels), 2 * len(left))
        alone = np.bincount(at, minlength=2 * len(left)) == 1
        levels.append(alone)
        left = left[~alone[at]]
    return levels


def slots(lanes: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
    """Slot of each key: the number of marks before its own; -1 for a key that meets none."""
    found, left, before = np.full(len(lanes), -1), np.arange(len(lanes)), 0
    for number, marks in enumerate(levels):
        at = _place(lanes[left], number, len(marks))
        hit = marks[at]
        found[left[hit]] = before + (np.cumsum(marks) - 1)[at[hit]]
        before += int(marks.sum())
        left = left[~hit]
    return found


def _write_bucket(folder: str):
    def run(rows: pa.Table) -> pa.Table:
        lanes = _lanes(rows["digest"])
        levels = hash_levels(lanes)
        marks = np.packbits(np.concatenate(levels)).tobytes()
        filled = rows.select(["digest", "winner", "copies"]).take(pa.array(np.argsort(slots(lanes, levels))))
        filled = filled.replace_schema_metadata({"marks": marks, "sizes": json.dumps([len(x) for x in levels])})
        bucket = rows["bucket"][0].as_py()
        # Each attempt writes a file of its own; only that of the attempt that ends well is listed.
        name = f"bucket-{bucket:06d}-{uuid.uuid4().hex[:8]}"
        store, base = fs.FileSystem.from_uri(folder)
        with store.open_output_stream(f"{base}/{name}") as out, pa.ipc.new_file(out, filled.schema) as writer:
            writer.write_table(filled)
        return pa.table({"bucket": pa.array([bucket], pa.int32()), "name": [name]})
    return run


def build_index(history: DataFrame, folder: str) -> DigestIndex:
    """Index the digests of ``history`` (key, digest) in ``folder``, which must be new.

    Of rows with equal digests the one with the largest key stays; rows without a key
    count as copies.  An empty history gives an index that knows no text.
    """
    folder = as_uri(folder)
    store, base = fs.FileSystem.from_uri(folder)
    store.create_dir(base)
    buckets = history.count() // BUCKET_TEXTS + 1
    distinct = history.groupBy("digest").agg(F.max("key").alias("winner"), F.count(F.lit(1)).alias("copies"))
    files = distinct.withColumn("bucket", _bucket(buckets)).groupBy("bucket").applyInArrow(_write_bucket(folder), "bucket int, name string")
    return DigestIndex(folder, buckets, {r["bucket"]: r["name"] for r in files.collect()})


def _look_up(index: DigestIndex, winner_type: pa.DataType):
    def load(bucket: int) -> tuple[pa.Table, np.ndarray, list[np.ndarray]] | None:
        if bucket not in index.files:
            return None
        store, base = fs.FileSystem.from_uri(index.folder)
        with store.open_input_file(f"{base}/{index.files[bucket]}") as source:
            table = pa.ipc.open_file(source).read_all()
        sizes = json.loads(table.schema.metadata[b"sizes"])
        marks = np.unpackbits(np.frombuffer(table.schema.metadata[b"marks"], dtype=np.uint8), count=sum(sizes)).astype(bool)
        return table, _lanes(table["digest"]), np.split(marks, np.cumsum(sizes)[:-1])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held = None, None
        for batch in batches:
            bucket = batch.column("bucket").to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(bucket)) + 1).tolist(), len(bucket)]
            for begin, end in zip(cuts, cuts[1:]):
                if begin == end:
                    continue
                if current != bucket[begin]:
                    current, held = bucket[begin], load(int(bucket[begin]))
                rows = batch.slice(begin, end - begin)
                winner, copies = pa.nulls(len(rows), winner_type), pa.nulls(len(rows), pa.int64())
                if held is not None:
                    table, stored, levels = held
                    lanes = _lanes(rows.column("digest"))
                    slot = slots(lanes, levels)
                    known = (slot >= 0) & (stored[slot] == lanes).all(axis=1)
                    at = pa.array(slot, mask=~known)
                    winner, copies = (table[name].take(at).combine_chunks() for name in ("winner", "copies"))
                    known = pa.array(known)
                else:
                    known = pa.array(np.zeros(len(rows), dtype=bool))
                yield pa.RecordBatch.from_arrays([rows.column("key"), rows.column("digest"), known, winner, copies], names=["key", "digest", "known", "winner", "copies"])
    return run


def look_up(rows: DataFrame, index: DigestIndex) -> DataFrame:
    """Each of ``rows`` (key, digest) with known, winner and copies; both are null if the index lacks the digest."""
    kind = rows.schema["key"].dataType
    arrow_kind = pa.int64() if kind.simpleString() == "bigint" else pa.int32() if kind.simpleString() == "int" else pa.string()
    ordered = rows.withColumn("bucket", _bucket(index.buckets)).repartitionByRange("bucket", "key").sortWithinPartitions("bucket")
    return ordered.mapInArrow(_look_up(index, arrow_kind), f"key {kind.simpleString()}, digest binary, known boolean, winner {kind.simpleString()}, copies long")


def find_repeats(docs: DataFrame, folder: str, history: DigestIndex | None = None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows (key, digest, winner, copies): which text stays of all equal to this one, and how many there are.

    Texts that ``history`` knows get its winner and its number of copies.  All others are
    indexed in ``folder``, a new folder, and looked up among themselves: the largest key
    stays.  Null and empty texts are equal.  Keys are whole numbers or strings and should
    be unique: rows with the same key and text stay together.  A row without a key has a
    winner only if an equal text has a key.  An empty table gives no rows; other columns
    of ``docs`` play no part, and texts are hashed whole whatever their length.
    """
    rows = text_digests(docs, key, text)
    columns = ["key", "digest", "winner", "copies"]
    if history is None:
        found = look_up(rows, build_index(rows, folder)).select(columns)
    else:
        checked = checkpoint(look_up(rows, history))
        others = checked.where("not known").select("key", "digest")
        found = checked.where("known").select(columns).union(look_up(others, build_index(others, folder)).select(columns))
    return found.withColumnRenamed("key", key)
