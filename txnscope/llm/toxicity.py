"""Toxic spans by a linear-chain conditional random field.

Each word is clean or toxic.  The field weighs a word by itself and by its
first bytes, and how states follow each other.  Only whole texts are labelled,
so training labels are made for words first: a word counts as toxic in a toxic
text if it, or its beginning, stands in many different contexts of toxic texts and
hardly ever in clean ones.  Forward-backward marginals then give every word a
probability, from which follow the score of a text and its offending spans.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from txnscope.llm import texts
from txnscope.llm.labelled import in_order, training_sample

MAX_TRAINING_TEXTS = 8_000
BITS = 18
BEGINNINGS = (4, 5, 6)
PURITY = 0.8
REPORT = T.StructType([T.StructField("score", T.DoubleType()), T.StructField("spans", T.ArrayType(T.LongType()))])


@dataclass
class Words:
    """Words of some texts: hashed features (one row per kind), byte bounds and the first word of each text."""

    features: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Words":
        data, offsets = texts.utf8(column)
        data = texts.LOWER[data]
        starts, ends, first = texts.words(data, offsets, texts.ALPHANUMERIC)
        hashes = texts.PrefixHash(texts.BYTE_KEYS[data])
        keys = [hashes.of(starts, ends)]
        keys += [hashes.of(starts, np.minimum(starts + n, ends)) + np.uint64(n) for n in BEGINNINGS]
        features = np.stack([texts.mix(k) >> np.uint64(64 - BITS) for k in keys]).astype(np.int32)
        return cls(features, starts, ends, first, offsets)

    def heads(self) -> np.ndarray:
        """Which words open a text."""
        flags = np.zeros(len(self.starts) + 1, dtype=bool)
        flags[self.first] = True
        return flags[:-1]


def _messages(emission: np.ndarray, head: np.ndarray, change: np.ndarray) -> np.ndarray:
    """Log odds of the toxic state given the words up to each word, ``change[a, b]`` weighing a step from a to b.

    A message forgets its past at a rate set by ``change``.  The sequence is thus
    cut into lanes that run side by side; each starts so many words early that the
    error of its start is gone.
    """
    n = len(emission)
    keeps = abs(np.tanh((change[0, 0] + change[1, 1] - change[0, 1] - change[1, 0]) / 4))
    warm = int(np.clip(np.ceil(-21 / np.log(max(keeps, 1e-9))), 8, 8192))
    lane = max(512, 4 * warm)
    count = -(-n // lane)
    padded = np.concatenate([np.zeros(warm), emission, np.zeros(count * lane - n)])
    fresh = np.concatenate([np.ones(warm, dtype=bool), head, np.zeros(count * lane - n, dtype=bool)])
    at = np.arange(count) * lane
    out = np.empty((lane, count))
    message = np.zeros(count)
    stay = np.exp(change)
    for step in range(warm + lane):
        odds = np.exp(np.clip(message, -500, 500))
        passed = np.log((stay[0, 1] + odds * stay[1, 1]) / (stay[0, 0] + odds * stay[1, 0]))
        message = padded[at + step] + np.where(fresh[at + step], 0.0, passed)
        if step >= warm:
            out[step - warm] = message
    return out.T.reshape(-1)[:n]


@dataclass
class Field:
    """Weights of the features, a common offset and the weights of state changes."""

    weights: np.ndarray
    offset: float
    change: np.ndarray

    @classmethod
    def empty(cls) -> "Field":
        return cls(np.zeros(1 << BITS), -3.0, np.zeros((2, 2)))

    def emission(self, words: Words) -> np.ndarray:
        return self.weights[words.features].sum(axis=0) + self.offset

    def passes(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Emission, forward and backward log odds of each word; the latter two include the emission."""
        emission, head = self.emission(words), words.heads()
        forward = _messages(emission, head, self.change)
        tail = np.append(head[1:], True)
        backward = _messages(emission[::-1], tail[::-1], self.change.T)[::-1]
        return emission, forward, backward

    def marginals(self, words: Words) -> np.ndarray:
        """Probability of each word to be toxic, given its whole text."""
        if not len(words.starts):
            return np.zeros(0)
        emission, forward, backward = self.passes(words)
        return 1 / (1 + np.exp(-np.clip(forward + backward - emission, -500, 500)))

    def fit(self, words: Words, labels: np.ndarray, steps: int, rate: float = 0.5, l2: float = 1e-4) -> "Field":
        """Raise the likelihood of the labelled words by adaptive gradient steps."""
        toxic = labels.astype(float)
        linked = np.flatnonzero(~words.heads()[1:])
        seen = np.bincount(labels[linked] * 2 + labels[linked + 1], minlength=4).reshape(2, 2).astype(float)
        squares, offset_squares, change_squares = np.full(1 << BITS, 1e-6), 1e-6, np.full((2, 2), 1e-6)
        scale = 1 / max(1.0, toxic.sum())
        for _ in range(steps):
            emission, forward, backward = self.passes(words)
            wrong = 1 / (1 + np.exp(-np.clip(forward + backward - emission, -500, 500))) - toxic
            a, b = forward[linked], backward[linked + 1]
            joint = np.stack([np.zeros(len(a)) + self.change[0, 0], b + self.change[0, 1], a + self.change[1, 0], a + b + self.change[1, 1]])
            joint = np.exp(joint - joint.max(axis=0))
            expected = (joint / joint.sum(axis=0)).sum(axis=1).reshape(2, 2)
            slope = sum(np.bincount(f, weights=wrong, minlength=1 << BITS) for f in words.features) * scale + l2 * self.weights
            squares += slope * slope
            self.weights -= rate * slope / np.sqrt(squares)
            offset_slope, change_slope = wrong.sum() * scale, (expected - seen) * scale + l2 * self.change
            offset_squares += offset_slope**2
            change_squares += change_slope**2
            self.offset -= rate * offset_slope / np.sqrt(offset_squares)
            self.change -= rate * change_slope / np.sqrt(change_squares)
        return self


def _count_contexts(part: pa.Table) -> pa.Table:
    """In how many different contexts each feature stands, in clean and in toxic texts."""
    column, labels = in_order(part)
    words = Words.of(column)
    toxic = np.repeat(labels > 0, np.diff(words.first))
    # Copies of a text repeat their contexts, so they count once.
    context = np.zeros(len(words.starts), dtype=np.uint64)
    context[:-1] += words.features[0][1:].astype(np.uint64)
    context[1:] += words.features[0][:-1].astype(np.uint64) << np.uint64(BITS)
    counts = np.zeros((2, 1 << BITS), dtype="<i4")
    for feature in words.features:
        for state in (0, 1):
            own = toxic == bool(state)
            pairs = np.unique((feature[own].astype(np.uint64) << np.uint64(2 * BITS)) | context[own])
            counts[state] += np.bincount((pairs >> np.uint64(2 * BITS)).astype(np.int64), minlength=1 << BITS).astype("<i4")
    return pa.table({"counts": [counts.tobytes()]})


def _fit_part(marks: np.ndarray, steps: int) -> Callable:
    def fit(part: pa.Table) -> pa.Table:
        column, labels = in_order(part)
        words = Words.of(column)
        toxic = np.repeat(labels > 0, np.diff(words.first)) & marks[words.features].any(axis=0)
        field = Field.empty().fit(words, toxic.astype(np.int64), steps)
        packed = np.concatenate([field.weights, [field.offset], field.change.reshape(-1)]).astype("<f4").tobytes()
        return pa.table({"texts": pa.array([len(labels)], pa.int64()), "field": [packed]})
    return fit


def train(docs: DataFrame, labels: DataFrame, label: str = "toxic", max_texts: int = MAX_TRAINING_TEXTS, parts: int = 8, steps: int = 25, key: str = "doc_id", text: str = "text") -> Field:
    """A field learned from at most ``max_texts`` labelled texts; without any, every word is clean."""
    sample = training_sample(docs, labels, label, max_texts, parts, key, text)
    counts = sample.groupBy("part").applyInArrow(_count_contexts, "counts binary").collect()
    if not counts:
        return Field.empty()
    clean, toxic = np.sum([np.frombuffer(c["counts"], dtype="<i4") for c in counts], axis=0).reshape(2, -1)
    marks = (toxic + 0.5) / (toxic + clean + 2.0) >= PURITY
    fields = sample.groupBy("part").applyInArrow(_fit_part(marks, steps), "texts long, field binary").collect()
    mean = np.average([np.frombuffer(f["field"], dtype="<f4") for f in fields], axis=0, weights=[f["texts"] for f in fields])
    return Field(mean[: 1 << BITS], float(mean[1 << BITS]), mean[-4:].reshape(2, 2))


def find_toxic_spans(docs: DataFrame, field: Field, into: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` (all by default) with column ``into``: score and spans of each text.

    The score is the probability of the most certain toxic word, 0 for texts without
    words.  Spans are start-end pairs of UTF-8 bytes that cover neighbouring words more
    likely toxic than not.  Texts of any length are read whole.
    """
    model = docs.sparkSession.sparkContext.broadcast(field)
    keep = [c for c in (docs.columns if keep is None else keep) if c != into]

    def report(column: pa.Array) -> pa.Array:
        words = Words.of(column)
        chance = model.value.marginals(words)
        row = np.repeat(np.arange(len(column)), np.diff(words.first))
        scores = np.zeros(len(column))
        np.maximum.at(scores, row, chance)
        bad, head = chance > 0.5, words.heads()
        opens, closes = bad.copy(), bad.copy()
        opens[1:] &= ~bad[:-1] | head[1:]
        closes[:-1] &= ~bad[1:] | head[1:]
        opens, closes = np.flatnonzero(opens), np.flatnonzero(closes)
        spans = np.stack([words.starts[opens], words.ends[closes]], axis=1) - words.offsets[row[opens]][:, None]
        bounds = 2 * np.searchsorted(row[opens], np.arange(len(column) + 1))
        spans = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(spans.reshape(-1), pa.int64()))
        return pa.StructArray.from_arrays([pa.array(scores), spans], names=["score", "spans"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.slices(batches, text):
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), report(batch.column(text))], names=[*keep, into])

    schema = T.StructType([*(docs.schema[c] for c in keep), T.StructField(into, REPORT)])
    return docs.select(*(F.col(f"`{c}`") for c in dict.fromkeys([*keep, text]))).mapInArrow(run, schema)
