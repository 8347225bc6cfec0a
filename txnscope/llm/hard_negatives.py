"""Hard negatives: for an anchor and a similar row of its label, the closest rows of other labels.

Scores are inner products of vectors of whole numbers, so they are exact and ties are
real.  Rows are stored in buckets of similar length, longest first.  A bucket keeps a
sorted list of its directions for every coordinate.  For a score that a row must at
least reach, an anchor's largest coordinates each leave a range of feasible values; only
rows inside all ranges are scored.  Where the ranges leave most of a bucket, all of it is
scored at once.  Anchors stream past the buckets, so a task holds one bucket and a few anchors.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from txnscope.llm.stored import checkpoint

BUCKET_VALUES = 4_000_000
SAMPLE_ROWS = 2_000
FOCUS = 4
_ANCHOR = "anchor bigint, positive bigint, positive_score bigint"


def whole_vectors(rows: DataFrame, asks: Column, key: str, vector: str, label: str, scale: int) -> DataFrame:
    """Rows (key, label, vector, length, asks) without those that lack a key, a label or a finite component.

    Each component becomes ``floor(scale * x)``.
    """
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * float(scale)).cast("double"))
    found = rows.where(F.col(key).isNotNull() & F.col(label).isNotNull() & F.coalesce(finite, F.lit(False))).select(
        F.col(key).cast("long").alias("key"), F.col(label).cast("string").alias("label"), whole.alias("vector"), F.coalesce(asks, F.lit(False)).alias("asks"),
    )
    return found.withColumn("length", F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)))


def _matrix(vectors: pa.Array, width: int | None = None) -> np.ndarray:
    """Vectors as the rows of a matrix; missing components count as 0."""
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    width = width or int(sizes.max(initial=0))
    out = np.zeros((len(sizes), width))
    row, place = np.repeat(np.arange(len(sizes)), sizes), np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    inside = place < width
    out[row[inside], place[inside]] = vectors.flatten().to_numpy()[inside]
    return out


class Bucket:
    """Rows of similar length, with a sorted list of unit values for each coordinate."""

    def __init__(self, rows: pa.Table):
        self.key = rows["key"].to_numpy()
        self.label = rows["label"].to_numpy()
        self.vectors = _matrix(rows["vector"].combine_chunks())
        length = np.sqrt((self.vectors ** 2).sum(axis=1))
        self.longest, self.shortest = length.max(initial=0), length.min(initial=np.inf)
        self.unit = self.vectors / np.maximum(length, 1e-300)[:, None]
        self.order = np.argsort(self.unit, axis=0)
        self.sorted = np.take_along_axis(self.unit, self.order, axis=0)

    def feasible(self, anchor: np.ndarray, least: float) -> np.ndarray | None:
        """Rows that may score ``least`` or more with ``anchor``; None if that may be most rows."""
        size = math.sqrt((anchor ** 2).sum())
        reach = size * (self.longest if least > 0 else self.shortest)
        if least > reach * (1 + 1e-9):
            return np.zeros(0, dtype=np.int64)
        if not reach or least <= -reach:
            return None
        angle = math.acos(max(-1.0, min(1.0, least / reach)))
        ranges = []
        for at in np.argsort(-np.abs(anchor))[:FOCUS]:
            own = math.acos(max(-1.0, min(1.0, anchor[at] / size)))
            low, high = math.cos(min(math.pi, own + angle)) - 1e-9, math.cos(max(0.0, own - angle)) + 1e-9
            begin, end = np.searchsorted(self.sorted[:, at], low), np.searchsorted(self.sorted[:, at], high, side="right")
            ranges.append((end - begin, begin, end, at, low, high))
        count, begin, end, at, *_ = min(ranges)
        if 2 * count > len(self.key):
            return None
        rows = self.order[begin:end, at]
        for _, _, _, at, low, high in ranges:
            value = self.unit[rows, at]
            rows = rows[(value >= low) & (value <= high)]
        return rows

    def scores(self, anchors: np.ndarray, least: list[float]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each anchor, the rows that may reach its ``least`` score, and their scores."""
        found = [self.feasible(anchor, bound) for anchor, bound in zip(anchors, least)]
        everywhere = [n for n, rows in enumerate(found) if rows is None]
        # Sums of whole numbers below 2**24 are exact in single precision.
        kind = np.float32 if self.longest * np.sqrt((anchors ** 2).sum(axis=1)).max(initial=0) < 2 ** 24 else np.float64
        whole = dict(zip(everywhere, anchors[everywhere].astype(kind) @ self.vectors.T.astype(kind))) if everywhere else {}
        for n, rows in enumerate(found):
            yield (np.arange(len(self.key)), whole[n]) if rows is None else (rows, self.vectors[rows] @ anchors[n])


def best(scores: np.ndarray, keys: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` highest scores, ties by smaller key."""
    places = np.arange(len(scores))
    if len(scores) > count:
        places = np.flatnonzero(scores >= np.partition(scores, -count)[-count])
    return places[np.lexsort((keys[places], -scores[places]))][:count]


def _least_of_best(scores: np.ndarray, count: int) -> float:
    """A score that the ``count`` best of a larger table surely reach."""
    return np.partition(scores, -count)[-count] if len(scores) >= count else -np.inf


def _positives(count: int, sample: Bucket) -> Callable:
    """The best rows of each anchor's own label in one bucket."""
    def search(bucket: Bucket, anchors: pa.RecordBatch) -> list[tuple]:
        vectors = _matrix(anchors.column("vector"), bucket.vectors.shape[1])
        keys, labels = anchors.column("key").to_numpy(), anchors.column("label").to_pylist()
        known = _matrix(anchors.column("vector"), sample.vectors.shape[1]) @ sample.vectors.T
        least = [_least_of_best(s[(sample.label == label) & (sample.key != key)], count) for s, key, label in zip(known, keys, labels)]
        out = []
        for key, label, (rows, scores) in zip(keys.tolist(), labels, bucket.scores(vectors, least)):
            own = (bucket.label[rows] == label) & (bucket.key[rows] != key)
            rows, scores = rows[own], scores[own]
            out += [(key, int(bucket.key[rows[n]]), int(scores[n])) for n in best(scores, bucket.key[rows], count)]
        return out
    return search


def _negatives(count: int, lower: int, upper: int, sample: Bucket) -> Callable:
    """The best rows of other labels in one bucket, within the score range that each positive sets."""
    def search(bucket: Bucket, anchors: pa.RecordBatch) -> list[tuple]:
        vectors = _matrix(anchors.column("vector"), bucket.vectors.shape[1])
        labels, positives = anchors.column("label").to_pylist(), anchors.column("positives").to_pylist()
        known = _matrix(anchors.column("vector"), sample.vectors.shape[1]) @ sample.vectors.T
        least = []
        for label, wanted, scores in zip(labels, positives, known):
            others = scores[sample.label != label]
            least.append(min((max(-(-lower * p["score"] // 100), _least_of_best(others[100 * others <= upper * p["score"]], count)) for p in wanted), default=np.inf))
        out = []
        for key, label, wanted, (rows, scores) in zip(anchors.column("key").to_pylist(), labels, positives, bucket.scores(vectors, least)):
            other = bucket.label[rows] != label
            rows, scores = rows[other], scores[other].astype(np.int64)
            for p in wanted:
                inside = np.flatnonzero((100 * scores >= lower * p["score"]) & (100 * scores <= upper * p["score"]))
                chosen = inside[best(scores[inside], bucket.key[rows[inside]], count)]
                out += [(key, p["positive"], p["score"], int(bucket.key[rows[n]]), int(scores[n])) for n in chosen]
        return out
    return search


def _stream_past(search: Callable, names: list[str]) -> Callable:
    """Read each bucket's rows, then let its anchors pass in batches."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held, bucket = None, [], None
        for batch in batches:
            group = 2 * batch.column("bucket").to_numpy() + batch.column("passing").to_numpy(zero_copy_only=False)
            cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(group)]
            for begin, end in zip(cuts, cuts[1:]):
                if begin == end:
                    continue
                if group[begin] // 2 != number:
                    number, held, bucket = group[begin] // 2, [], None
                part = batch.slice(begin, end - begin)
                if group[begin] % 2 == 0:
                    held.append(part)
                    continue
                if not held:
                    continue
                bucket = bucket or Bucket(pa.Table.from_batches(held))
                for at in range(0, len(part), 64):
                    if found := search(bucket, part.slice(at, 64)):
                        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], names=names)
    return run


def _search_all(placed: DataFrame, anchors: DataFrame, buckets: int, search: Callable, schema: str) -> DataFrame:
    rows = placed.select("key", "label", "vector", F.array().cast(anchors.schema["positives"].dataType).alias("positives"), "bucket", F.lit(False).alias("passing"))
    sent = anchors.select("key", "label", "vector", "positives", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))).alias("bucket"), F.lit(True).alias("passing"))
    names = [field.split()[0] for field in schema.split(", ")]
    return rows.union(sent).repartition(buckets, "bucket").sortWithinPartitions("bucket", "passing").mapInArrow(_stream_past(search, names), schema)


def _first(rows: DataFrame, by: list[str], score: str, key: str, count: int) -> DataFrame:
    """The ``count`` best rows of each group with their rank; Spark limits groups before the shuffle as well."""
    order = Window.partitionBy(*by).orderBy(F.desc(score), key)
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine(
    rows: DataFrame, asks: Column, positives: int = 5, negatives: int = 5, lower: int = 80, upper: int = 100, scale: int = 256,
    key: str = "vec_id", vector: str = "embedding", label: str = "label",
) -> DataFrame:
    """Rows (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    Anchors are the rows for which ``asks`` is true.  Their positives are the rows of their
    label with the highest scores.  The negatives of a positive are the best rows of other
    labels that score between ``lower`` and ``upper`` percent of it; there may be none.
    Ties go to the smaller key.  Keys are whole numbers, and a row is no partner of rows with
    its own key.  Rows with a null key, label or vector, or with a component that is null or
    not finite, take no part.  Shorter vectors count as if filled up with 0.  An empty table gives
    no rows, and other columns of ``rows`` play no part.
    """
    vectors = checkpoint(whole_vectors(rows, asks, key, vector, label, scale))
    values = vectors.agg(F.sum(F.size("vector"))).first()[0] or 0
    ordered = vectors.repartitionByRange(values // BUCKET_VALUES + 1, F.desc("length"), "key")
    placed = checkpoint(ordered.withColumn("bucket", F.spark_partition_id()))
    buckets = (placed.agg(F.max("bucket")).first()[0] or 0) + 1
    # A bounded sample gives every search a score to start from; it never decides a result.
    sample = Bucket(placed.orderBy(F.xxhash64("key"), "key").limit(SAMPLE_ROWS).select("key", "label", "vector").toArrow())
    anchors = placed.where("asks").withColumn("positives", F.array().cast("array<struct<positive: bigint, score: bigint>>"))
    close = _search_all(placed, anchors, buckets, _positives(positives, sample), _ANCHOR)
    close = _first(close, ["anchor"], "positive_score", "positive", positives)
    wanted = close.groupBy("anchor").agg(F.collect_list(F.struct("positive", F.col("positive_score").alias("score"))).alias("positives"))
    asking = checkpoint(anchors.drop("positives").join(wanted, F.col("key") == F.col("anchor")))
    found = _search_all(placed, asking, buckets, _negatives(negatives, lower, upper, sample), _ANCHOR + ", negative bigint, negative_score bigint")
    return _first(found, ["anchor", "positive"], "negative_score", "negative", negatives).select(
        F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank", F.col("negative").alias("negative_id"), "positive_score", "negative_score",
    )
