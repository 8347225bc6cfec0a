"""Benchmark decontamination with suffix arrays.

Each slice of the training texts gets a suffix array over its words.  Every
suffix of every benchmark item is looked up in it by binary search, one word
deeper at a time, which gives the longest verbatim match and all places where
a whole window of the item stands.

Only runs of benchmark words can hold a match, so only they enter the suffix
array: it stays small where the corpus has little in common with the benchmark.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, functions as F, types as T

from txnscope.llm import texts

WINDOW_WORDS = 10
BLOCK_BYTES = 32_000_000

REPORT = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("n_hit", T.LongType()),
    T.StructField("longest_match", T.LongType()),
    T.StructField("longest_start", T.LongType()),
    T.StructField("items", T.ArrayType(T.StringType())),
    T.StructField("spans", T.ArrayType(T.LongType())),
])


class BenchmarkIndex:
    """Words of a block of benchmark items as small numbers, and the suffixes to search for."""

    def __init__(self, ids: list[str | None], items: list[str | None], window: int):
        data, offsets = texts.utf8(pa.array(items, pa.large_string()))
        data = texts.LOWER[data]
        starts, ends, first = texts.words(data, offsets, texts.ALPHANUMERIC)
        self.vocabulary, numbers = np.unique(texts.word_keys(data, starts, ends), return_inverse=True)
        self.words = numbers + 1
        self.ids = ids
        length = np.diff(first)
        self.window = np.minimum(length, window)
        item = np.repeat(np.arange(len(length)), length)
        left = first[item + 1] - np.arange(len(item))
        searched = left >= self.window[item]
        self.start, self.item, self.left = np.flatnonzero(searched), item[searched], left[searched]
        self.shortest = int(self.window[self.window > 0].min()) if len(item) else 0


def suffix_array(words: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes, ordered by their first ``depth`` words, by doubling the sorted prefix."""
    rank, reach = words.astype(np.int64), 1
    order = np.argsort(rank, kind="stable")
    while reach < depth:
        after = np.zeros(len(rank), dtype=np.int64)
        after[:-reach] = rank[reach:] + 1
        key = rank * (int(rank.max()) + 2) + after
        order = np.argsort(key, kind="stable")
        new = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
        rank[order] = new
        if new[-1] == len(rank) - 1:
            break
        reach *= 2
    return order


def _bound(words: np.ndarray, order: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """First suffix in each ``[low, high)`` whose word at ``depth`` is not below the wanted one."""
    low, high = low.copy(), high.copy()
    while (open_ := low < high).any():
        middle = (low + high) >> 1
        below = open_ & (words[order[np.where(open_, middle, 0)] + depth] < wanted)
        low = np.where(below, middle + 1, low)
        high = np.where(open_ & ~below, middle, high)
    return low


def _search(index: BenchmarkIndex, keys: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (length, items, places) of the verbatim matches in a slice, shorter ones first."""
    if not len(index.vocabulary) or not len(keys):
        return
    number = np.searchsorted(index.vocabulary, keys)
    number[number == len(index.vocabulary)] = 0
    known = index.vocabulary[number] == keys
    breaks = ~known
    head = known.copy()
    head[1:] &= breaks[:-1]
    edges = first[1:-1]
    edges = edges[(edges > 0) & (edges < len(keys))]
    head[edges] = known[edges]
    begin = np.flatnonzero(head)
    stop = np.append(begin[1:], len(keys))
    total = np.concatenate([[0], np.cumsum(known)])
    stop = begin + total[stop] - total[begin]
    long_enough = stop - begin >= index.shortest
    place, run = texts.spread(begin[long_enough], stop[long_enough] + 1)
    if not len(place):
        return
    last = np.append(run[1:] != run[:-1], True)
    words = np.where(last, 0, number[np.minimum(place, len(keys) - 1)] + 1)
    deepest = int(index.left.max())
    order = suffix_array(words, deepest)
    words = np.concatenate([words, np.zeros(deepest + 1, dtype=words.dtype)])
    low, high = np.zeros(len(index.start), dtype=np.int64), np.full(len(index.start), len(order))
    start, item, left = index.start, index.item, index.left
    for depth in range(deepest):
        wanted = index.words[start + depth]
        low, high = _bound(words, order, depth, low, high, wanted), _bound(words, order, depth, low, high, wanted + 1)
        whole = (low < high) & (depth + 1 >= index.window[item])
        if whole.any():
            found, source = texts.spread(low[whole], high[whole])
            yield depth + 1, item[whole][source], place[order[found]]
        go_on = (low < high) & (left > depth + 1)
        if not go_on.any():
            return
        start, item, left, low, high = (x[go_on] for x in (start, item, left, low, high))


def _report(index: BenchmarkIndex, column: pa.Array, earlier: list[dict] | None) -> pa.Array:
    data, offsets = texts.utf8(column)
    data = texts.LOWER[data]
    starts, ends, first = texts.words(data, offsets, texts.ALPHANUMERIC)
    keys = texts.word_keys(data, starts, ends)
    n = len(column)
    longest, longest_at = np.zeros(n, dtype=np.int64), np.full(n, -1, dtype=np.int64)
    begins, stops, pairs = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros((0, 2), np.int64)]
    for length, item, place in _search(index, keys, first):
        row = np.searchsorted(first, place, side="right") - 1
        last_first = np.argsort(-place)
        longest_at[row[last_first]] = (place - first[row])[last_first]
        longest[row] = length
        exact = index.window[item] == length
        begins.append(place[exact])
        stops.append(place[exact] + length)
        pairs.append(np.unique(np.stack([row[exact], item[exact]], axis=1), axis=0))
    items: list[set] = [set() for _ in range(n)]
    for row, item in np.concatenate(pairs):
        items[row].add(index.ids[item])
    for row, old in enumerate(earlier or []):
        items[row].update(old["items"])
        span = np.array(old["spans"], dtype=np.int64).reshape(-1, 2) + first[row]
        begins.append(span[:, 0])
        stops.append(span[:, 1])
        if old["longest_match"] > longest[row]:
            longest[row], longest_at[row] = old["longest_match"], old["longest_start"]
    hit = texts.covered(len(keys), np.concatenate(begins), np.concatenate(stops))
    # A run of hit words ends where its text ends.
    joins = np.zeros(len(hit) + 1, dtype=bool)
    joins[first] = True
    left, right = hit.copy(), hit.copy()
    left[1:] &= ~hit[:-1] | joins[1:-1]
    right[:-1] &= ~hit[1:] | joins[1:-1]
    left, right = np.flatnonzero(left), np.flatnonzero(right) + 1
    row = np.searchsorted(first, left, side="right") - 1
    spans = np.stack([left - first[row], right - first[row]], axis=1).reshape(-1)
    span_offsets = 2 * np.searchsorted(row, np.arange(n + 1))
    return pa.StructArray.from_arrays([
        pa.array(np.diff(first), pa.int64()),
        pa.array(texts.row_sums(hit, first), pa.int64()),
        pa.array(longest, pa.int64()),
        pa.array(longest_at, pa.int64(), mask=longest == 0),
        pa.array([sorted(x, key=lambda i: (i is None, i)) for x in items], pa.list_(pa.string())),
        pa.ListArray.from_arrays(pa.array(span_offsets, pa.int32()), pa.array(spans, pa.int64())),
    ], fields=[pa.field(f.name, t) for f, t in zip(REPORT, [pa.int64()] * 4 + [pa.list_(pa.string()), pa.list_(pa.int64())])])


def _scan(index: Broadcast, text: str, into: str, keep: list[str], again: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.slices(batches, text):
            earlier = batch.column(into).to_pylist() if again else None
            report = _report(index.value, batch.column(text), earlier)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), report], names=[*keep, into])
    return run


def report_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    into: str,
    window: int = WINDOW_WORDS,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    keep: list[str] | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """The columns ``keep`` of ``docs`` (all by default) with a report of benchmark matches in column ``into``.

    Words are runs of letters, digits and non-ASCII characters, with A-Z
    lower-cased.  A window is ``window`` consecutive words of an item; a shorter
    item is one window.  The report holds the words of the text, those inside a
    window (``n_hit``, and as start-end pairs in ``spans``), the longest verbatim
    match with its first word, and the ids of the items found.

    The benchmark is broadcast in blocks of about ``block_bytes``; a larger one
    takes one more pass over the texts per block, without a shuffle.  Null and
    empty texts have no words and no match; null items are never found.  Rows
    that repeat are each reported, and an empty benchmark matches nothing.
    """
    spark = docs.sparkSession
    keep = docs.columns if keep is None else keep
    items = benchmark.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // block_bytes))
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block) if blocks > 1 else items
        rows = part.collect()
        index = spark.sparkContext.broadcast(BenchmarkIndex([r["id"] for r in rows], [r["text"] for r in rows], window))
        last = block == blocks - 1
        columns = list(dict.fromkeys(keep if last else [*keep, text]))
        schema = T.StructType([*(docs.schema[c] for c in columns), T.StructField(into, REPORT)])
        inputs = list(dict.fromkeys([*keep, text, *([into] if block else [])]))
        docs = docs.select(*(F.col(f"`{c}`") for c in inputs)).mapInArrow(_scan(index, text, into, columns, block > 0), schema)
    return docs


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """``docs`` without the texts that hold a window of any benchmark item; columns stay as they are."""
    into = texts.free_name(docs, "benchmark_matches")
    return report_matches(docs, benchmark, into, **options).where(F.col(into)["n_hit"] == 0).drop(into)
