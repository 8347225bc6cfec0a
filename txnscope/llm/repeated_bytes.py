"""Removing long byte strings that a corpus has shown before, with sorted suffixes.

The suffixes of a shard are merge-sorted by comparing hashes: prefix polynomial
hashes give the hash of any stretch in constant time, binary search over them the
common extension of two suffixes, and the byte after it their order.  Suffixes that
come out as equal are verified byte by byte.  Only suffixes that start a
path of windows whose smallest gram repeats need sorting; :mod:`shared_windows` says
how shards then compare their sorted paths.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, functions as F

from txnscope.llm import texts
from txnscope.llm.shared_windows import SHARD_BYTES, Paths, Shard, find_repeated, shard_count

LENGTH = 100


class SuffixSorter:
    """Orders suffixes of a text, each read up to a length of its own."""

    def __init__(self, data: np.ndarray, hashes: texts.PrefixHash):
        self.data, self.hashes = data, hashes

    def common(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Length of the longest common extension of suffixes a and b, ``most`` at most."""
        low, high = np.zeros(len(a), dtype=np.int64), most.copy()
        while (low < high).any():
            middle = (low + high + 1) >> 1
            same = self.hashes.of(a, a + middle) == self.hashes.of(b, b + middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low

    def compare(self, a: np.ndarray, a_size: np.ndarray, b: np.ndarray, b_size: np.ndarray) -> np.ndarray:
        """-1, 0 or 1 for each pair of suffixes."""
        least = np.minimum(a_size, b_size)
        common = self.common(a, b, least)
        ended = common == least
        last = len(self.data) - 1
        by_byte = self.data[np.minimum(a + common, last)].astype(np.int64) - self.data[np.minimum(b + common, last)]
        return np.sign(np.where(ended, a_size - b_size, by_byte))

    def sort(self, starts: np.ndarray, sizes: np.ndarray, group: np.ndarray) -> np.ndarray:
        """Order of the suffixes within their groups, which are ascending; equal ones keep their order.

        All groups are merged at once: a suffix moves by the number of suffixes of
        the neighbouring run that go before it, found by binary search.
        """
        order = np.arange(len(starts))
        opens = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]])) if len(group) else order
        size = np.diff(np.append(opens, len(group)))
        base, total = np.repeat(opens, size), np.repeat(size, size)
        index, run = np.arange(len(starts)) - base, 1
        while len(size) and run < size.max():
            pair = index // (2 * run) * (2 * run)
            left = index - pair < run
            begin = np.where(left, pair + run, pair)
            end = np.minimum(begin + run, total)
            moving = np.flatnonzero(begin < end)
            low, high = (base + begin)[moving], (base + end)[moving]
            first, own, before = low.copy(), order[moving], left[moving]
            while len(open_ := np.flatnonzero(low < high)):
                middle = (low[open_] + high[open_]) >> 1
                other = order[middle]
                sign = self.compare(starts[other], sizes[other], starts[own[open_]], sizes[own[open_]])
                ahead = (sign < 0) | ((sign == 0) & ~before[open_])
                low[open_] = np.where(ahead, middle + 1, low[open_])
                high[open_] = np.where(ahead, high[open_], middle)
            place = np.arange(len(starts))
            place[moving] = (base + pair)[moving] + (index - np.where(left, pair, pair + run))[moving] + low - first
            merged = np.empty_like(order)
            merged[place] = order
            order, run = merged, 2 * run
        return order

    def verify(self, a: np.ndarray, b: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Whether the first ``sizes`` bytes of suffixes a and b are the same, compared byte by byte."""
        wrong = np.zeros(len(a), dtype=bool)
        for at in range(0, len(a), 20_000):
            part = slice(at, at + 20_000)
            left, pair = texts.spread(a[part], a[part] + sizes[part])
            right, _ = texts.spread(b[part], b[part] + sizes[part])
            wrong[at + pair[self.data[left] != self.data[right]]] = True
        return ~wrong


def _build(length: int, gram: int):
    def build(rows: pa.Table) -> tuple[Shard, tuple]:
        rows = rows.sort_by([("key", "ascending"), ("text", "ascending")])
        unknown = pa.compute.is_null(rows["key"])
        rows = pa.concat_tables([rows.filter(unknown), rows.filter(pa.compute.invert(unknown))])
        data, first = texts.utf8(rows["text"].cast(pa.large_string()).combine_chunks())
        hashes = texts.PrefixHash(texts.BYTE_KEYS[data])
        sorter = SuffixSorter(data, hashes)

        def order(paths: Paths) -> np.ndarray:
            by_gram = np.argsort(paths.grams, kind="stable")
            gram_ = paths.grams[by_gram]
            same = np.concatenate([[False], gram_[1:] == gram_[:-1], [False]])
            several = np.flatnonzero(same[1:] | same[:-1])
            chosen = by_gram[several]
            starts, sizes = paths.starts[chosen], paths.counts[chosen] - 1 + length
            sorted_ = sorter.sort(starts, sizes, gram_[several])
            by_gram[several] = chosen[sorted_]
            starts, sizes = starts[sorted_], sizes[sorted_]
            hashes_ = paths.hashes[by_gram[several]]
            equal = np.flatnonzero((hashes_[1:] == hashes_[:-1]) & (sizes[1:] == sizes[:-1]))
            if not sorter.verify(starts[equal], starts[equal + 1], sizes[equal]).all():
                raise ArithmeticError("two different passages have the same hash; change the hash base in texts.py")
            return by_gram

        return Shard.of(hashes, first, length, gram, order), (rows["key"], data)
    return build


def _report(own: tuple, repeated: np.ndarray, shard: Shard) -> pa.Table:
    key, data = own
    first = shard.first
    head = np.zeros(len(data) + 1, dtype=bool)
    head[first] = True
    opens = repeated.copy()
    opens[1:] &= ~repeated[:-1] | head[1:-1]
    closes = repeated.copy()
    closes[:-1] &= ~repeated[1:] | head[1:-1]
    opens, closes = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    row = np.searchsorted(first, opens, side="right") - 1
    spans = (np.stack([opens, closes], axis=1) - first[row][:, None]).reshape(-1)
    kept = np.concatenate([[0], np.cumsum(~repeated)])[first]
    return pa.table({
        "key": key, "n_bytes": pa.array(np.diff(first)), "n_removed": pa.array(np.diff(first) - np.diff(kept)),
        "spans": pa.ListArray.from_arrays(pa.array(2 * np.searchsorted(row, np.arange(len(first))), pa.int32()), pa.array(spans)),
        "kept": pa.Array.from_buffers(pa.binary(), len(key), [None, pa.py_buffer(kept.astype(np.int32)), pa.py_buffer(data[~repeated])]),
    })


def remove_repeated_bytes(docs: DataFrame, length: int = LENGTH, key: str = "doc_id", text: str = "text", shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Rows (key, n_bytes, n_removed, spans, kept): texts without the bytes that the corpus has shown before.

    A byte goes if a string of ``length`` bytes around it also starts earlier: in a text
    with a smaller key, or earlier in the same text.  Strings are judged on the
    input and never cross texts.  ``spans`` holds start-end pairs of the removed bytes,
    ``kept`` the others, which may cut a character in two.  Keys must be numbers; null keys
    come first, and rows with equal keys follow each other in the order of their
    texts.  Null texts are empty.
    """
    shards = shard_count(docs, text, shard_bytes)
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    place = F.coalesce(F.col("key").cast("double"), F.lit(float("-inf")))
    cuts = sorted(set(rows.select(F.col("key").cast("double")).approxQuantile("key", [n / shards for n in range(1, shards)], 0.1 / shards))) if shards > 1 else []
    if cuts:
        cutter = Bucketizer(splits=[float("-inf"), *cuts, float("inf")], inputCol="place", outputCol="shard")
        sharded = cutter.transform(rows.withColumn("place", place)).select(F.col("shard").cast("long").alias("shard"), "key", "text")
    else:
        sharded = rows.select(F.lit(0).cast("long").alias("shard"), "key", "text")
    schema = f"key {docs.schema[key].dataType.simpleString()}, n_bytes long, n_removed long, spans array<long>, kept binary"
    found = find_repeated(sharded, shards, _build(length, length // 2 + 2), _report, schema, earlier=True)
    return found.withColumnRenamed("key", key)
