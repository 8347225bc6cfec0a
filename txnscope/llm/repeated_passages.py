"""Removing long passages that stand more than once in a corpus, by a compacted de Bruijn graph of words.

Every window of ``length`` words is an edge of the graph, and neighbouring windows share a node.
The corpus holds as many edges as words, so the graph is built from the repeated part alone:

1. Windows in a row that have the same smallest gram travel as one run.  Equal windows have the
   same smallest gram, so a gram found once rules out all windows of its run.
2. If all runs of a gram are equal, the run is an arc of the graph as a whole.  Otherwise paths
   branch there, and each window becomes an arc of its own.
3. Joins tell for each arc which arcs come before and after it.  Where two arcs
   only ever follow each other, in every text, they compact to one path.
4. The words of each path are read at its coordinates in each text and hashed with BLAKE2.  Only
   paths whose words stand in at least two places are removed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from txnscope.llm import texts
from txnscope.llm.shared_windows import Paths

LENGTH = 35
WORD_BLOCK = 65_536


class Words:
    """Words of the texts of a batch, end to end; ``first`` is where each text starts."""

    def __init__(self, column: pa.Array):
        self.data, offsets = texts.utf8(column)
        self.starts, self.ends, self.first = texts.words(self.data, offsets, texts.NOT_SPACE)

    def hashes(self) -> texts.PrefixHash:
        return texts.PrefixHash(texts.word_keys(self.data, self.starts, self.ends))

    def joined(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The chosen words with a space after each, and where each starts (one more at the end)."""
        starts, ends = self.starts[chosen], self.ends[chosen]
        bounds = np.concatenate([[0], np.cumsum(ends - starts + 1)])
        out = np.empty(bounds[-1], dtype=np.uint8)
        for at in range(0, len(chosen), WORD_BLOCK):
            part = slice(at, at + WORD_BLOCK)
            place, _ = texts.spread(starts[part], ends[part] + 1)
            out[bounds[at]: bounds[at] + len(place)] = self.data[np.minimum(place, len(self.data) - 1)]
        out[bounds[1:] - 1] = 0x20
        return out, bounds


def _long(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64) if values.dtype == np.uint64 else values.astype(np.int64))


def _runs(length: int, gram: int, places: bool):
    """Smallest gram of each run of windows with the run's hash or, with ``places``, where it stands."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.slices(batches, "text"):
            words = Words(batch.column("text"))
            paths = Paths.of(words.hashes(), words.first, length, gram)
            found = {"gram": _long(paths.grams)}
            if not places:
                found["run"] = _long(paths.hashes)
            else:
                row = np.searchsorted(words.first, paths.starts, side="right") - 1
                found["doc"] = batch.column("doc").take(pa.array(row))
                found["start"] = pa.array((paths.starts - words.first[row]).astype(np.int32))
                found["windows"] = pa.array(paths.counts.astype(np.int32))
            yield pa.RecordBatch.from_pydict(found)
    return run


def _packed() -> Column:
    """Start and count of windows in one number, which takes a third of the space of a pair in a list."""
    return F.shiftleft(F.col("start").cast("long"), 32).bitwiseOR(F.col("windows").cast("long").bitwiseAND(F.lit(0xFFFFFFFF)))


def _unpacked() -> list[Column]:
    return [F.shiftright("place", 32).cast("int").alias("start"), F.col("place").bitwiseAND(F.lit(0xFFFFFFFF)).cast("int").alias("windows")]


def _spans(batch: pa.RecordBatch, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, first window and end of each span in the column ``spans``, see :func:`_packed`."""
    spans = batch.column("spans")
    packed = spans.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    row = pa.compute.list_parent_indices(spans).to_numpy()
    start = words.first[row] + (packed >> 32)
    return row, start, start + packed.astype(np.int32)


def _arcs(length: int):
    """Arcs of the runs in ``spans``, each with the arc before it or 0; runs with a negative count fall into single windows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.slices(batches, "text"):
            words = Words(batch.column("text"))
            row, start, stop = _spans(batch, words)
            branches = stop < start
            at, source = texts.spread(start[branches], 2 * start[branches] - stop[branches])
            row = np.concatenate([row[~branches], row[branches][source]])
            start, stop = np.concatenate([start[~branches], at]), np.concatenate([stop[~branches], at + 1])
            order = np.argsort(start)
            row, start, stop = row[order], start[order], stop[order]
            arcs = texts.mix(words.hashes().of(start, stop - 1 + length) + (stop - start).astype(np.uint64))
            before = np.zeros(len(arcs), dtype=np.uint64)
            before[1:] = np.where(stop[:-1] == start[1:], arcs[:-1], 0)
            yield pa.RecordBatch.from_pydict({
                "doc": batch.column("doc").take(pa.array(row)), "start": pa.array((start - words.first[row]).astype(np.int32)),
                "windows": pa.array((stop - start).astype(np.int32)), "arc": _long(arcs), "before": _long(before),
            })
    return run


def _digests(length: int):
    """BLAKE2 hash of the words that each path in ``spans`` covers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.slices(batches, "text"):
            words = Words(batch.column("text"))
            row, start, stop = _spans(batch, words)
            data, bounds = words.joined(np.arange(len(words.starts)))
            view = memoryview(data)
            digests = [hashlib.blake2b(view[a:b], digest_size=16).digest() for a, b in zip(bounds[start].tolist(), bounds[stop + length - 1].tolist())]
            yield pa.RecordBatch.from_pydict({
                "doc": batch.column("doc").take(pa.array(row)), "start": pa.array((start - words.first[row]).astype(np.int32)),
                "windows": pa.array((stop - start).astype(np.int32)), "digest": pa.array(digests, pa.binary()),
            })
    return run


def _without_spans(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.slices(batches, "text"):
            words = Words(batch.column("text"))
            first = words.first
            _, start, stop = _spans(batch, words)
            gone = texts.covered(len(words.starts), start, stop + length - 1)
            change = np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8))
            # Spans end with their text, also where the next one starts with a removed word.
            edges = first[1:-1][(first[1:-1] > 0) & (first[1:-1] < len(gone))]
            edges = np.unique(edges[gone[edges] & gone[edges - 1]])
            opens, closes = np.sort(np.append(np.flatnonzero(change == 1), edges)), np.sort(np.append(np.flatnonzero(change == -1), edges))
            row = np.searchsorted(first, opens, side="right") - 1
            spans = (np.stack([opens, closes], axis=1) - first[row][:, None]).reshape(-1)
            left = np.flatnonzero(~gone)
            data, bounds = words.joined(left)
            at = bounds[np.searchsorted(left, first)]
            kept = [bytes(data[a: max(a, b - 1)]).decode() for a, b in zip(at[:-1].tolist(), at[1:].tolist())]
            yield pa.RecordBatch.from_pydict({
                "key": batch.column("key"), "n_words": _long(np.diff(first)), "n_removed": _long(texts.row_sums(gone, first)),
                "spans": pa.ListArray.from_arrays(pa.array(2 * np.searchsorted(row, np.arange(len(first))), pa.int32()), _long(spans)),
                "kept": pa.array(kept, pa.string()),
            })
    return run


def _read_at(dealt: DataFrame, places: DataFrame, read: Callable, schema: str, how: str = "inner") -> DataFrame:
    """``read`` the texts of ``dealt`` (doc, key, text) at ``places`` (doc, start, windows)."""
    lists = places.groupBy("doc").agg(F.collect_set(_packed()).alias("spans"))
    spans = F.coalesce("spans", F.array().cast("array<long>")).alias("spans")
    return dealt.join(lists, "doc", how).select("doc", "key", "text", spans).mapInArrow(read, schema)


def repeated_runs(rows: DataFrame, length: int, gram: int) -> DataFrame:
    """Rows (doc, start, windows): runs of windows whose smallest gram stands more than once.

    The count of windows is negative if different runs share the gram.
    """
    grams = rows.select("text").mapInArrow(_runs(length, gram, False), "gram long, run long").groupBy("gram").agg(
        F.count(F.lit(1)).alias("places"), F.when(F.min("run") == F.max("run"), 1).otherwise(-1).alias("sign"),
    ).where("places > 1").select("gram", "sign")
    placed = rows.select("doc", "text").mapInArrow(_runs(length, gram, True), "gram long, doc long, start int, windows int")
    found = placed.select("gram", "doc", _packed().alias("place")).join(grams, "gram").select("doc", "sign", *_unpacked())
    return found.select("doc", "start", (F.col("windows") * F.col("sign")).alias("windows"))


def compacted_paths(arcs: DataFrame) -> DataFrame:
    """Rows (doc, start, windows): nonbranching paths of ``arcs`` (doc, start, windows, arc, before) that stand more than once.

    An arc continues the one before it if it never follows another and both stand equally often:
    then the one before never goes on in another way either, nor ends there.
    """
    nodes = arcs.groupBy("arc").agg(
        F.count(F.lit(1)).alias("places"), ((F.min("before") == F.max("before")) & (F.min("before") != 0)).alias("one_in"),
    ).where("places > 1")
    in_text = Window.partitionBy("doc").orderBy("start")
    follows = F.col("one_in") & F.coalesce(F.lag("places").over(in_text) == F.col("places"), F.lit(False))
    found = arcs.select("doc", "arc", _packed().alias("place")).join(nodes, "arc").select("doc", "places", "one_in", *_unpacked())
    found = found.select("doc", "start", "windows", (~follows).cast("int").alias("opens"))
    numbered = found.withColumn("path", F.sum("opens").over(in_text.rowsBetween(Window.unboundedPreceding, 0)))
    windows = F.max(F.col("start") + F.col("windows")) - F.min("start")
    return numbered.groupBy("doc", "path").agg(F.min("start").alias("start"), windows.alias("windows")).drop("path")


def remove_repeated_passages(docs: DataFrame, length: int = LENGTH, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows (key, n_words, n_removed, spans, kept): texts without the passages that stand anywhere else too.

    Words are split by ASCII white space and compared as they are.  A word goes if a
    window of ``length`` words around it also starts at any other place, in the same text
    or another; all copies go, the first too.  ``spans`` holds start-end pairs of
    removed words, ``kept`` the other words joined by single spaces.  Null texts have no
    words, an empty table gives an empty one, and other columns are ignored.  Keys may be null or
    repeat.  A task holds one text at a time, with about 40 bytes for each of its bytes.
    """
    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.xxhash64(key, text).alias("doc"), F.col(key).alias("key"), F.col(text).alias("text"))
    # All steps that read texts at given places share this one shuffle.
    dealt = rows.repartition("doc")
    arcs = _read_at(dealt, repeated_runs(rows, length, length // 2), _arcs(length), "doc long, start int, windows int, arc long, before long")
    paths = compacted_paths(arcs)
    read = _read_at(dealt, paths, _digests(length), "doc long, start int, windows int, digest binary")
    confirmed = read.join(read.groupBy("digest").count().where("count > 1").select("digest"), "digest", "left_semi")
    schema = f"key {kind}, n_words long, n_removed long, spans array<long>, kept string"
    return _read_at(dealt, confirmed, _without_spans(length), schema, "left").withColumnRenamed("key", key)
