"""Text quality by logistic regression over hashed word n-grams.

The weights are learned with follow-the-regularised-leader updates, one text at
a time, on several partitions of a bounded sample at once; the models of the
partitions are averaged.  A score is a sparse dot product.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from txnscope.llm import texts
from txnscope.llm.labelled import in_order, training_sample

MAX_TRAINING_TEXTS = 16_000
BITS = 18

# Kinds of bytes: white space splits tokens, and so does a change between words and marks.
_KIND = np.full(256, 2, dtype=np.uint8)
_KIND[~texts.NOT_SPACE] = 0
_KIND[texts.ALPHANUMERIC] = _KIND[ord("A"): ord("Z") + 1] = 1


def features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed single tokens and pairs of neighbours of each text, and the text of each.

    Tokens are words or runs of punctuation marks, lower-cased.  A token that repeats
    the one before gives the same pair whatever it is.
    """
    data, offsets = texts.utf8(column)
    kind = _KIND[data]
    change = np.ones(len(data), dtype=bool)
    change[1:] = kind[1:] != kind[:-1]
    change[offsets[(offsets > 0) & (offsets < len(data))]] = True
    starts = np.flatnonzero(change)
    ends = np.append(starts[1:], len(data))[: len(starts)]
    real = kind[starts] > 0
    starts, ends = starts[real], ends[real]
    keys = texts.word_keys(texts.LOWER[data], starts, ends)
    row = np.searchsorted(offsets, starts, side="right") - 1
    neighbours = np.flatnonzero(row[1:] == row[:-1])
    left, right = keys[neighbours], keys[neighbours + 1]
    pairs = np.where(left == right, np.uint64(1), texts.mix(left + right * np.uint64(3)))
    return (np.concatenate([keys, texts.mix(pairs)]) >> np.uint64(64 - BITS)).astype(np.int64), np.concatenate([row, row[neighbours]])


@dataclass
class Learner:
    """Follow-the-regularised-leader logistic regression with rates per weight."""

    rate: float = 2.0
    smooth: float = 0.1
    l1: float = 0.001
    l2: float = 0.001
    passes: int = 4
    scale: float = 16.0

    def fit(self, rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray) -> np.ndarray:
        """Weights by feature; the last one is the intercept."""
        size = (1 << BITS) + 1
        lead, squares = np.zeros(size), np.zeros(size)

        def weights(at: np.ndarray) -> np.ndarray:
            z = lead[at]
            w = (np.sign(z) * self.l1 - z) / ((self.smooth + np.sqrt(squares[at])) / self.rate + self.l2)
            return np.where(np.abs(z) <= self.l1, 0.0, w)

        for _ in range(self.passes):
            for (at, values), label in zip(rows, labels):
                w = weights(at)
                slope = (1 / (1 + np.exp(-np.clip(w @ values, -30, 30))) - label) * values
                more = squares[at] + slope * slope
                lead[at] += slope - (np.sqrt(more) - np.sqrt(squares[at])) / self.rate * w
                squares[at] = more
        return weights(np.arange(size))

    def rows(self, column: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
        at, row = features(column)
        order = np.argsort(row, kind="stable")
        bounds = np.searchsorted(row[order], np.arange(len(column) + 1))
        out = []
        for a, b in zip(bounds, bounds[1:]):
            kinds, counts = np.unique(at[order[a:b]], return_counts=True)
            out.append((np.append(kinds, 1 << BITS), np.append(counts * (self.scale / max(1, b - a)), 1.0)))
        return out

    def score(self, column: pa.Array, weights: np.ndarray) -> np.ndarray:
        at, row = features(column)
        total = np.bincount(row, weights=weights[at], minlength=len(column))
        count = np.maximum(np.bincount(row, minlength=len(column)), 1)
        return 1 / (1 + np.exp(-np.clip(total * self.scale / count + weights[-1], -30, 30)))


def _fit_part(learner: Learner) -> Callable:
    def fit(part: pa.Table) -> pa.Table:
        column, labels = in_order(part)
        weights = learner.fit(learner.rows(column), labels)
        return pa.table({"texts": pa.array([len(labels)], pa.int64()), "weights": [weights.astype("<f4").tobytes()]})
    return fit


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", max_texts: int = MAX_TRAINING_TEXTS, parts: int = 4, learner: Learner = Learner(), key: str = "doc_id", text: str = "text") -> np.ndarray:
    """Weights learned from at most ``max_texts`` labelled texts; all 0 (every score 0.5) without any."""
    sample = training_sample(docs, labels, label, max_texts, parts, key, text)
    models = sample.groupBy("part").applyInArrow(_fit_part(learner), "texts long, weights binary").collect()
    if not models:
        return np.zeros((1 << BITS) + 1)
    return np.average([np.frombuffer(m["weights"], dtype="<f4") for m in models], axis=0, weights=[m["texts"] for m in models])


def score(docs: DataFrame, weights: np.ndarray, into: str = "score", text: str = "text", keep: list[str] | None = None, learner: Learner = Learner()) -> DataFrame:
    """The columns ``keep`` (all by default) with each text's chance of label 1.

    A null or empty text has the score of the intercept.  A column named as ``into`` is replaced.
    """
    model = docs.sparkSession.sparkContext.broadcast(weights)
    keep = [c for c in (docs.columns if keep is None else keep) if c != into]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.slices(batches, text):
            found = pa.array(learner.score(batch.column(text), model.value), pa.float64())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), found], names=[*keep, into])

    schema = T.StructType([*(docs.schema[c] for c in keep), T.StructField(into, T.DoubleType())])
    return docs.select(*(F.col(f"`{c}`") for c in dict.fromkeys([*keep, text]))).mapInArrow(run, schema)
