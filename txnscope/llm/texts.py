"""Texts of an Arrow batch as numpy arrays: bytes, words, and hashes of any stretch of them.

Every operator that works on words or substrings reads its texts through this
module, so a batch costs a few vector operations instead of a Python step per
word.  A null text counts as an empty one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

SLICE_BYTES = 4_000_000
BLOCK_BYTES = 65_536
LONG_WORD = 128

_ODD_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_ODD_BASE, -1, 2**64)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"): ord("Z") + 1] += 32

# Bytes inside a word: everything but ASCII white space, or only letters, digits and non-ASCII.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[0x30:0x3A] = ALPHANUMERIC[0x61:0x7B] = ALPHANUMERIC[0x80:] = True


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = values.astype(np.uint64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


BYTE_KEYS = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_ODD_BASE))


class _Powers:
    """Powers of the hash base and of its inverse modulo 2**64, grown on demand."""

    up = np.ones(1, dtype=np.uint64)
    down = np.ones(1, dtype=np.uint64)

    @classmethod
    def reach(cls, n: int) -> None:
        if len(cls.up) < n:
            size = max(n, 1 << 16)
            for name, base in (("up", _ODD_BASE), ("down", _INVERSE)):
                steps = np.full(size, base, dtype=np.uint64)
                steps[0] = 1
                setattr(cls, name, np.cumprod(steps, dtype=np.uint64))


class PrefixHash:
    """Polynomial hash of any stretch of a sequence in constant time.

    Equal stretches have equal hashes wherever they stand, in whichever batch.  Meant
    for stretches of a few hundred items: see :func:`word_keys` for longer ones.
    """

    def __init__(self, keys: np.ndarray):
        n = len(keys)
        _Powers.reach(n + 1)
        self.sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(keys * _Powers.up[:n], dtype=np.uint64, out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self.sums[ends] - self.sums[starts]) * _Powers.down[starts]

    def windows(self, length: int) -> np.ndarray:
        """Hashes of all stretches of ``length`` items, by start."""
        n = len(self.sums) - length
        if n <= 0:
            return np.zeros(0, dtype=np.uint64)
        return (self.sums[length:] - self.sums[:n]) * _Powers.down[:n]


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column end to end, and where each row starts (one more at the end)."""
    if not len(column):
        return np.zeros(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    column = pc.fill_null(column, "")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, dtype=kind)[column.offset: column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return raw[at[0]: at[-1]], at - at[0]


def slices(batches: Iterator[pa.RecordBatch], text: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``max_bytes`` of text; a longer text stands alone."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        begin = 0
        while begin < len(ends):
            before = ends[begin - 1] if begin else 0
            end = max(begin + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            yield batch.slice(begin, end - begin)
            begin = end


def words(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of each maximal run of ``inside`` bytes, and each row's first word (one more at the end)."""
    flags = inside[data]
    opens, closes = flags.copy(), flags.copy()
    opens[1:] &= ~flags[:-1]
    closes[:-1] &= ~flags[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    opens[edges] = flags[edges]
    closes[edges - 1] = flags[edges - 1]
    starts = np.flatnonzero(opens)
    return starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, offsets)


def word_keys(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit key for each word, in order of place; equal words have equal keys.

    Long words go through BLAKE2, since regular patterns of two letters can have equal
    polynomial hashes from 512 letters on.  Works through the text in blocks, so it
    needs little memory beside the places of the words.
    """
    keys = np.zeros(len(starts), dtype=np.uint64)
    long = np.flatnonzero(ends - starts > LONG_WORD)
    begin = 0
    for stop in [*long.tolist(), len(starts)]:
        while begin < stop:
            at = starts[begin]
            end = min(stop, max(begin + 1, int(np.searchsorted(ends, at + BLOCK_BYTES, side="right"))))
            block = PrefixHash(BYTE_KEYS[data[at: ends[end - 1]]])
            keys[begin:end] = block.of(starts[begin:end] - at, ends[begin:end] - at)
            begin = end
        if stop < len(starts):
            word = np.ascontiguousarray(data[starts[stop]: ends[stop]])
            keys[stop] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
            begin = stop + 1
    return mix(keys)


def spread(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of the ranges ``[start, end)``, and the range that each comes from."""
    counts = np.maximum(ends - starts, 0)
    source = np.repeat(np.arange(len(counts)), counts)
    first = np.cumsum(counts) - counts
    return np.arange(len(source)) - first[source] + starts[source], source


def covered(n: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of ``n`` positions lie in at least one range ``[start, end)``."""
    change = np.bincount(starts, minlength=n + 1)[: n + 1] - np.bincount(ends, minlength=n + 1)[: n + 1]
    return np.cumsum(change)[:n] > 0


def row_sums(flags: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of the items of each row, whose items start at ``first``."""
    total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return total[first[1:]] - total[first[:-1]]


def free_name(frame: DataFrame, wanted: str) -> str:
    """``wanted``, lengthened until no column of ``frame`` has that name in any case."""
    taken = {c.lower() for c in frame.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted
