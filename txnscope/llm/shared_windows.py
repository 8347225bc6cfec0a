"""Finding windows of a fixed length that a corpus holds more than once.

Texts are dealt to shards of a few megabytes.  Sending every window of every
shard to be compared would cost eight times the corpus, so windows travel as paths: runs
of neighbouring windows that share their smallest gram.  Equal windows have
the same smallest gram, so they can only meet among paths of that gram.

1. Each shard sends the hash of every distinct path, and apart from these every distinct gram
   with one of its paths and whether it has more.  A path that stands elsewhere as a
   whole needs no further work, nor does one whose gram has no other path.
2. Where different paths share a gram, one copy of each sends its single windows.

Answers go back as one byte per path or window, in the order in which they were
sent.  A shard sends a gram, path or window once however often it holds it, so
neither the copies of a text nor the surroundings of a common line meet in one task.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from txnscope.llm import texts

SHARD_BYTES = 4_000_000
GONE, SEND = 1, 2
GRAMS, PATHS, WINDOWS = 1, 2, 3
_SENT = "round int, bucket long, shard long, keys array<long>, paths array<long>"
_ANSWER = "shard long, round int, bucket long, flags binary"


def shard_count(docs: DataFrame, text: str, shard_bytes: int = SHARD_BYTES) -> int:
    """Number of shards that hold about ``shard_bytes`` of text each."""
    return max(1, -(-(docs.agg(F.sum(F.octet_length(text))).first()[0] or 0) // shard_bytes))


@dataclass
class Paths:
    """Runs of windows that share their smallest gram: first window, number of windows, gram and hash."""

    starts: np.ndarray
    counts: np.ndarray
    grams: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(cls, sequence: texts.PrefixHash, first: np.ndarray, length: int, gram: int) -> "Paths":
        """Paths of texts whose items stand end to end, each text starting at ``first``."""
        grams = sequence.windows(gram)
        width, least = length - gram + 1, grams
        reach = 1
        while 2 * reach <= width:
            least = np.minimum(least[:-reach], least[reach:])
            reach *= 2
        if reach < width:
            least = np.minimum(least[: len(least) - (width - reach)], least[width - reach:])
        inside = texts.covered(len(least), first[:-1][np.diff(first) >= length], first[1:][np.diff(first) >= length] - length + 1)
        # A path ends where the smallest gram changes, or is left behind.
        turn = np.ones(len(least) + 1, dtype=bool)
        turn[1:-1] = (least[1:] != least[:-1]) | (grams[: len(least)][:-1] == least[:-1])
        before, after = np.zeros(len(least), dtype=bool), np.zeros(len(least), dtype=bool)
        before[1:], after[:-1] = inside[:-1], inside[1:]
        starts = np.flatnonzero(inside & (turn[:-1] | ~before))
        stops = np.flatnonzero(inside & (turn[1:] | ~after)) + 1
        hashes = texts.mix(sequence.of(starts, stops - 1 + length) + (stops - starts).astype(np.uint64))
        return cls(starts, stops - starts, texts.mix(least[starts]), hashes & ~np.uint64(1))


@dataclass
class Shard:
    """Texts of a shard, their paths, and which paths are equal."""

    sequence: texts.PrefixHash
    first: np.ndarray
    paths: Paths
    length: int
    groups: np.ndarray  # number of the distinct path that each path is, in the order in which they are sent
    firsts: np.ndarray  # the first path of each distinct one

    @classmethod
    def of(cls, sequence: texts.PrefixHash, first: np.ndarray, length: int, gram: int, order: Callable | None = None) -> "Shard":
        """``order(paths)`` may sort equal paths together in its own way; it must keep paths of a gram together, grams ascending."""
        paths = Paths.of(sequence, first, length, gram)
        by_path = np.lexsort((paths.hashes, paths.grams)) if order is None else order(paths)
        grams, hashes = paths.grams[by_path], paths.hashes[by_path]
        new = np.ones(len(by_path), dtype=bool)
        new[1:] = (grams[1:] != grams[:-1]) | (hashes[1:] != hashes[:-1])
        groups = np.empty(len(by_path), dtype=np.int64)
        groups[by_path] = np.cumsum(new) - 1
        return cls(sequence, first, paths, length, groups, by_path[new])

    def sent_windows(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts of the windows to send, their distinct hashes, and the hash of each start."""
        sent = np.sort(self.firsts[(states & SEND) > 0])
        at, _ = texts.spread(self.paths.starts[sent], self.paths.starts[sent] + self.paths.counts[sent])
        distinct, number = np.unique(texts.mix(self.sequence.of(at, at + self.length)), return_inverse=True)
        return at, distinct, number

    def repeated(self, states: np.ndarray, flags: np.ndarray, earlier: bool) -> np.ndarray:
        """Which items lie in a window that stands elsewhere, or that started before if ``earlier``."""
        at, distinct, number = self.sent_windows(states)
        known = flags[number] > 0 if len(at) else np.zeros(0, dtype=bool)
        if earlier:
            opening = np.zeros(len(at), dtype=bool)
            opening[np.unique(number, return_index=True)[1]] = True
            known |= ~opening
        else:
            known |= np.bincount(number, minlength=len(distinct))[number] > 1 if len(at) else False
        whole = (states[self.groups] & GONE) > 0
        if earlier:
            again = np.ones(len(self.groups), dtype=bool)
            again[self.firsts] = False
            whole |= again
        starts = np.concatenate([self.paths.starts[whole], at[known]])
        stops = np.concatenate([(self.paths.starts + self.paths.counts - 1)[whole], at[known]]) + self.length
        return texts.covered(len(self.sequence.sums) - 1, starts, stops)


def _packed(step: int, shard: int, buckets: int, keys: np.ndarray, paths: np.ndarray) -> pa.Table:
    """Ascending keys as one row per bucket, a range of keys."""
    bucket = ((keys >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
    cuts = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1]])) if len(keys) else np.zeros(0, dtype=np.int64)
    bounds = pa.array(np.append(cuts, len(keys)), pa.int32())
    lists = lambda x: pa.ListArray.from_arrays(bounds, pa.array(x.view(np.int64))) if len(cuts) else pa.array([], pa.list_(pa.int64()))
    paths = lists(paths) if len(paths) else pa.array([[]] * len(cuts), pa.list_(pa.int64()))
    return pa.table({"round": pa.array(np.full(len(cuts), step), pa.int32()), "bucket": pa.array(bucket[cuts].astype(np.int64)), "shard": pa.array(np.full(len(cuts), shard), pa.int64()), "keys": lists(keys), "paths": paths})


def sent_paths(shard: Shard, number: int, buckets: int) -> pa.Table:
    """Every distinct gram of a shard with one of its paths, and the hash of every distinct path.

    The lowest bit tells whether the gram has more paths here, or the path more copies.
    """
    grams, hashes = shard.paths.grams[shard.firsts], shard.paths.hashes[shard.firsts]
    distinct, first, paths = np.unique(grams, return_index=True, return_counts=True)
    copies = np.bincount(shard.groups, minlength=len(shard.firsts)) > 1
    by_hash = np.argsort(hashes, kind="stable")
    return pa.concat_tables([
        _packed(GRAMS, number, buckets, distinct, hashes[first] | (paths > 1).astype(np.uint64)),
        _packed(PATHS, number, buckets, (hashes | copies.astype(np.uint64))[by_hash], np.zeros(0, np.uint64)),
    ])


def _states(shard: Shard, answers: pa.Table) -> np.ndarray:
    """For each distinct path of a shard, whether it stands elsewhere and whether to send its windows."""
    states = np.zeros(len(shard.firsts), dtype=np.uint8)
    states[np.argsort(shard.paths.hashes[shard.firsts], kind="stable")] = _flags(answers, PATHS)
    gram = np.unique(shard.paths.grams[shard.firsts], return_inverse=True)[1]
    return np.where(_flags(answers, GRAMS)[gram] > 0, states, states & GONE) if len(states) else states


def _answers(sent: pa.Table, earlier: bool) -> pa.Table:
    """What each shard has to know about the keys that it sent to this bucket."""
    step = sent["round"][0].as_py()
    lists = sent["keys"].combine_chunks()
    sizes = pa.compute.list_value_length(lists).to_numpy(zero_copy_only=False)
    shard = np.repeat(sent["shard"].to_numpy(), sizes)
    keys = lists.flatten().to_numpy().view(np.uint64)
    local = np.zeros(len(keys), dtype=bool)
    if step == PATHS:
        local, keys = (keys & np.uint64(1)) > 0, keys >> np.uint64(1)
    order = np.lexsort((shard, keys))
    key = keys[order]
    new = np.concatenate([[True], key[1:] != key[:-1]])
    number = np.cumsum(new) - 1
    if step == GRAMS:
        path = sent["paths"].combine_chunks().flatten().to_numpy().view(np.uint64)[order]
        differs = (path & np.uint64(1)) > 0
        differs[1:] |= ~new[1:] & (path[1:] >> np.uint64(1) != path[:-1] >> np.uint64(1))
        flags = (np.bincount(number, weights=differs)[number] > 0).astype(np.uint8)
    else:
        gone = ~new if earlier else (np.bincount(number) + np.bincount(number, weights=local[order]))[number] > 1
        flags = gone.astype(np.uint8) * GONE
        if step == PATHS:
            flags |= new.astype(np.uint8) * SEND
    back = np.empty(len(order), dtype=np.uint8)
    back[order] = flags
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    return pa.table({
        "shard": sent["shard"], "round": pa.array(np.full(len(sizes), step), pa.int32()), "bucket": sent["bucket"],
        "flags": pa.array([back[a:b].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary()),
    })


def _flags(answers: pa.Table, step: int) -> np.ndarray:
    own = answers.filter(pa.compute.equal(answers["round"], step)).sort_by("bucket")
    return np.frombuffer(b"".join(own["flags"].to_pylist()), dtype=np.uint8)


def find_repeated(sharded: DataFrame, shards: int, build: Callable[[pa.Table], tuple[Shard, object]], report: Callable[[object, np.ndarray, Shard], pa.Table], schema: str, earlier: bool) -> DataFrame:
    """Report on every shard which of its items lie in windows found elsewhere.

    ``sharded`` has a column ``shard``; ``build`` makes a :class:`Shard` of the rows
    of one, and ``report`` the rows to return.  With ``earlier``, only windows that also
    start earlier count, where shards are in ascending order.
    """
    dealt = sharded.repartition(shards, "shard")

    def send_paths(rows: pa.Table) -> pa.Table:
        return sent_paths(build(rows)[0], rows["shard"][0].as_py(), shards)

    def send_windows(rows: pa.Table, answers: pa.Table) -> pa.Table:
        if not len(rows) or not _flags(answers, GRAMS).any():
            return _packed(WINDOWS, 0, shards, np.zeros(0, np.uint64), np.zeros(0, np.uint64))
        shard, _ = build(rows)
        return _packed(WINDOWS, rows["shard"][0].as_py(), shards, shard.sent_windows(_states(shard, answers))[1], np.zeros(0, np.uint64))

    def conclude(rows: pa.Table, answers: pa.Table) -> pa.Table:
        shard, own = build(rows)
        return report(own, shard.repeated(_states(shard, answers), _flags(answers, WINDOWS), earlier), shard)

    answer = lambda sent: _answers(sent, earlier)
    states = dealt.groupBy("shard").applyInArrow(send_paths, _SENT).groupBy("round", "bucket").applyInArrow(answer, _ANSWER)
    windows = dealt.groupBy("shard").cogroup(states.groupBy("shard")).applyInArrow(send_windows, _SENT)
    flags = windows.groupBy("round", "bucket").applyInArrow(answer, _ANSWER)
    return dealt.groupBy("shard").cogroup(states.unionByName(flags).groupBy("shard")).applyInArrow(conclude, schema)
