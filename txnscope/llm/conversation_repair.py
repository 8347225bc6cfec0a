"""Cheapest repair of damaged conversations by weighted interval parsing.

A sound conversation is empty, or an optional system turn followed by pairs of user and
assistant turns.  The repair grammar derives every sequence of turns from such a
conversation: a turn is kept, gets another role, is deleted, or was missing and is
inserted.  Its nonterminals say what a span does to the state of the conversation (from
``p`` to ``q``), so all binary rules read (p, q) -> (p, r) (r, q).  The cell of a span holds,
for each nonterminal, the least cost and of equally cheap edits the first in ASCII order.

Every split of a span into two allows the same derivations under these rules, so one split
a span is enough: spans of one turn are joined to spans of two, four, eight and so on.  That
also lets a very long conversation be parsed in pieces, one for each task that holds some
of its turns, whose cells are joined in the end.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from txnscope.llm.stored import checkpoint

SPACES = " \t\n\x0b\x0c\r"
KEEP, REROLE, DELETE, INSERT, CUT = 0, 1, 2, 5, 5

START, SYSTEM, USER, ASSISTANT = range(4)
FINAL = (START, ASSISTANT)
# The state after a turn whose role starts with the letter, by the state before it.
FOLLOWS = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
ROLES = {USER: "user", ASSISTANT: "assistant"}
LEGAL = {"su", "ua", "au"}

Cells = dict[tuple[int, int], tuple[int, str]]


def join(left: Cells, right: Cells) -> Cells:
    """Cells of a span from those of its two parts."""
    out: Cells = {}
    for (p, r), (cost, edits) in left.items():
        for q in range(4):
            if (r, q) in right:
                more = right[r, q]
                option = (cost + more[0], edits + more[1])
                if (p, q) not in out or option < out[p, q]:
                    out[p, q] = option
    return out


def _insertions() -> Cells:
    """The closure of insertions: what any number of new user and assistant turns can do."""
    closure: Cells = {(p, p): (0, "") for p in range(4)}
    step = closure | {(p, q): (INSERT, "I") for letter in "ua" for p, q in FOLLOWS[letter].items()}
    for _ in range(4):
        closure = join(closure, step)
    return closure


INSERTED = _insertions()


@functools.cache
def turn_cells(code: str) -> Cells:
    """Cells of one turn: ``d`` must go; else the initial of its role, in upper case if its text is cut off."""
    own: Cells = {(p, p): (DELETE, "D") for p in range(4)}
    if code != "d":
        extra = CUT if code.isupper() else 0
        for letter, moves in FOLLOWS.items():
            edit = (KEEP + extra, "K") if letter == code.lower() else (REROLE + extra, "R")
            if edit[1] == "K" or letter != "s":
                for move in moves.items():
                    own[move] = min(own.get(move, edit), edit)
    return join(join(INSERTED, own), INSERTED)


def _parse(codes: str) -> Cells:
    spans = [turn_cells(code) for code in codes]
    while len(spans) > 1:
        joined = [join(a, b) for a, b in zip(spans[::2], spans[1::2])]
        spans = joined + spans[len(spans) - len(spans) % 2:]
    return spans[0]


_parse_short = functools.lru_cache(100_000)(_parse)


def parse(codes: str) -> Cells:
    """Cells of a sequence of turns; short ones recur and are remembered."""
    return _parse_short(codes) if len(codes) <= 12 else _parse(codes)


def _text_id():
    return F.unhex(F.substring(F.sha2("text", 256), 1, 32))


def _ordered_turns(turns: DataFrame) -> DataFrame:
    """Distinct turns without their texts, in order of conversation and turn, with the number of their partition.

    ``copies`` counts equal rows; ``again`` marks texts that the same role gave in an earlier turn.
    """
    trimmed = F.rtrim("text", F.lit(SPACES))
    fault = F.when(F.length(trimmed) == 0, "blank").when(~F.right(trimmed, F.lit(1)).isin(".", "!", "?"), "truncated").otherwise("")
    order = F.struct(F.col("turn").isNotNull().alias("dated"), "turn")
    rows = turns.select("key", "turn", "role", _text_id().alias("text_id"), fault.alias("fault")).groupBy("key", "turn", "role", "text_id", "fault").agg(F.count(F.lit(1)).alias("copies"))
    repeated = rows.groupBy("key", "role", "text_id").agg(F.min(order).alias("first"), F.count(F.lit(1)).alias("turns")).where("turns > 1").drop("turns")
    marked = rows.join(repeated, ["key", "role", "text_id"], "left").withColumn("again", F.coalesce(order > F.col("first"), F.lit(False))).drop("first")
    by = ["key", "turn", "role", "text_id"]
    return checkpoint(marked.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("part", F.spark_partition_id()))


class _Piece:
    """The turns of one conversation within one partition."""

    def __init__(self, rows: pa.RecordBatch | pa.Table):
        self.rows = rows.to_pylist()
        self.key, self.part = self.rows[0]["key"], self.rows[0]["part"]
        self.initials = "".join((r["role"][:1] or " ") * r["copies"] for r in self.rows)
        self.codes = "".join(self._codes(r) for r in self.rows)

    @staticmethod
    def _codes(row: dict) -> str:
        if row["fault"] == "blank" or row["again"]:
            return "d" * row["copies"]
        letter = row["role"][:1] if row["role"][:1] in ("s", "u", "a") else "x"
        return (letter.upper() if row["fault"] else letter) + "d" * (row["copies"] - 1)


def _pieces(batches: Iterator[pa.RecordBatch], edges_only: bool = False) -> Iterator[_Piece]:
    """The conversations of a partition, or only its first and its last."""
    held = list(batches)
    if not held or not sum(map(len, held)):
        return
    rows = pa.Table.from_batches(held).combine_chunks()
    key = rows["key"].combine_chunks()
    changes = pc.not_equal(key[1:], key[:-1]).to_numpy(zero_copy_only=False)
    cuts = [0, *(np.flatnonzero(changes) + 1).tolist(), len(rows)]
    spans = list(zip(cuts, cuts[1:]))
    for begin, end in [spans[0], *spans[1:][-1:]] if edges_only else spans:
        yield _Piece(rows.slice(begin, end - begin))


_CELL = "array<struct<start: int, stop: int, cost: bigint, edits: string>>"


def _edge_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cells of the conversations that may go on in the partitions before or after."""
    for piece in _pieces(batches, edges_only=True):
        cells = [{"start": p, "stop": q, "cost": cost, "edits": edits} for (p, q), (cost, edits) in parse(piece.codes).items()]
        kind = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32()), ("cost", pa.int64()), ("edits", pa.string())]))
        yield pa.RecordBatch.from_arrays([
            pa.array([piece.key]), pa.array([piece.part], pa.int32()), pa.array([cells], kind),
            pa.array([piece.initials[-1]]), pa.array([piece.rows[-1]["turn"]], pa.int64()),
        ], names=["key", "part", "cells", "initial", "turn"])


def _choose_states(pieces: pa.Table) -> pa.Table:
    """States in which each piece of one conversation starts and stops in its cheapest repair."""
    pieces = pieces.sort_by("part").to_pylist()
    best = {START: (0, "", [START])}
    for piece in pieces:
        options: dict[int, tuple] = {}
        for cell in piece["cells"]:
            if cell["start"] in best:
                cost, edits, path = best[cell["start"]]
                option = (cost + cell["cost"], edits + cell["edits"], [*path, cell["stop"]])
                options[cell["stop"]] = min(option, options.get(cell["stop"], option))
        best = options
    path = min(best[q] for q in FINAL if q in best)[2]
    before = [None, *pieces[:-1]]
    return pa.table({
        "key": [p["key"] for p in pieces], "part": pa.array([p["part"] for p in pieces], pa.int32()),
        "start": pa.array(path[:-1], pa.int32()), "stop": pa.array(path[1:], pa.int32()),
        "initial": pa.array([p and p["initial"] for p in before], pa.string()), "turn": pa.array([p and p["turn"] for p in before], pa.int64()),
    })


def _edited(piece: _Piece, edits: str, state: int) -> list[dict]:
    """The turns that remain after ``edits``, starting in ``state``; inserted ones have no text."""
    kept, rows = [], (r for r in piece.rows for _ in range(r["copies"]))
    for place, edit in enumerate(edits):
        row = None if edit == "I" else next(rows)
        if edit == "D":
            continue
        state = FOLLOWS[row["role"][0]][state] if edit == "K" else ASSISTANT if state == USER else USER
        kept.append({"place": place, "role": row["role"] if edit == "K" else ROLES[state], "text_id": row and row["text_id"]})
    return kept


_KEPT = pa.list_(pa.struct([("place", pa.int64()), ("role", pa.string()), ("text_id", pa.binary())]))
_COUNTS = ["turns", "blank", "duplicate", "truncated", "illegal", "cost"]


def _repair_pieces(states: dict[tuple, dict]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[dict] = []
        for piece in _pieces(batches):
            known, cells = states.get((piece.part, piece.key)), parse(piece.codes)
            start = known["start"] if known else START
            cost, edits = cells[start, known["stop"]] if known else min(cells[START, q] for q in FINAL if (START, q) in cells)
            initials = (known and known["initial"] or "") + piece.initials
            turns = {r["turn"] for r in piece.rows if r["turn"] is not None}
            blank = sum(r["copies"] for r in piece.rows if r["fault"] == "blank")
            repeated = sum(r["copies"] - (not r["again"]) for r in piece.rows if r["fault"] != "blank")
            found.append({
                "key": piece.key, "part": piece.part, "first_turn": min(turns, default=None), "last_turn": max(turns, default=None),
                "turns": len(turns - {known["turn"]} if known else turns), "blank": blank, "duplicate": repeated,
                "truncated": sum(r["fault"] == "truncated" and not r["again"] for r in piece.rows),
                "illegal": sum(a + b not in LEGAL for a, b in zip(initials, initials[1:])),
                "cost": cost, "edits": edits, "kept": _edited(piece, edits, start),
            })
            if len(found) == 1000:
                yield _batch(found)
                found = []
        if found:
            yield _batch(found)
    return run


def _batch(found: list[dict]) -> pa.RecordBatch:
    kinds = {"part": pa.int32(), "edits": pa.string(), "kept": _KEPT} | dict.fromkeys(["first_turn", "last_turn", *_COUNTS], pa.int64())
    return pa.RecordBatch.from_arrays([pa.array([r[name] for r in found], kinds.get(name)) for name in found[0]], names=list(found[0]))


def _plain(turns: DataFrame, key: str, turn: str, role: str, text: str) -> DataFrame:
    """Turns under fixed names; a null role or text is one space, and turns of no conversation are left out."""
    return turns.where(F.col(key).isNotNull()).select(
        F.col(key).alias("key"), F.col(turn).cast("long").alias("turn"),
        F.coalesce(F.col(role), F.lit(" ")).alias("role"), F.coalesce(F.col(text), F.lit(" ")).alias("text"),
    )


def find_repairs(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """The cheapest repair of each conversation, stored in one or more pieces (key, part).

    Each piece has counts of blank, duplicate and truncated turns (the first that applies), of
    illegal neighbours and of distinct turn numbers, the cost and the ``edits``: K (keep, free), R
    (new role, 1), D (delete, 2) and I (insert an empty turn, 5).  Blank and duplicate turns
    must go; a truncated one costs 5 more if it stays.  ``kept`` lists what remains.

    Turns are read by number, null first; equal numbers by role and by a digest of the text.
    A null role or text counts as one space.  Texts of any length are read once and never
    held; an empty table gives no rows; other columns play no part.
    """
    kind = turns.schema[key].dataType.simpleString()
    ordered = _ordered_turns(_plain(turns, key, turn, role, text))
    edges = checkpoint(ordered.mapInArrow(_edge_cells, f"key {kind}, part int, cells {_CELL}, initial string, turn long"))
    parted = edges.join(edges.groupBy("key").agg(F.count(F.lit(1)).alias("pieces")).where("pieces > 1").select("key"), "key", "left_semi")
    # At most two conversations of each partition go on elsewhere, so this table is small.
    states = parted.groupBy("key").applyInArrow(_choose_states, f"key {kind}, part int, start int, stop int, initial string, turn long").collect()
    counts = ", ".join(f"{name} long" for name in _COUNTS)
    schema = f"key {kind}, part int, first_turn long, last_turn long, {counts}, edits string, kept array<struct<place: bigint, role: string, text_id: binary>>"
    return checkpoint(ordered.mapInArrow(_repair_pieces({(r["part"], r["key"]): r.asDict() for r in states}), schema))


def report(repairs: DataFrame) -> DataFrame:
    """One row per conversation: gaps in its turn numbers, faults, cost of the repair and all edits in order."""
    pieces = F.array_sort(F.collect_list(F.struct("part", "edits")))
    sums = [F.sum(name).alias(name) for name in _COUNTS]
    whole = repairs.groupBy("key").agg(F.min("first_turn").alias("first_turn"), F.max("last_turn").alias("last_turn"), *sums, pieces.alias("pieces"))
    gaps = F.coalesce(F.col("last_turn") - F.col("first_turn") + 1 - F.col("turns"), F.lit(0)).cast("long")
    return whole.select("key", gaps.alias("gaps"), *_COUNTS[1:], F.array_join("pieces.edits", "").alias("edits"))


def repaired_turns(turns: DataFrame, repairs: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """The repaired conversations (key, part, place, role, text), to be read in order of part and place."""
    known = _plain(turns, key, turn, role, text).select("key", _text_id().alias("text_id"), "text").dropDuplicates(["key", "text_id"])
    kept = repairs.select("key", "part", F.inline("kept"))
    return kept.join(known, ["key", "text_id"], "left").select("key", "part", "place", "role", F.coalesce("text", F.lit("")).alias("text"))


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current, state = None, None
    for batch in batches:
        for key, line in zip(batch.column("key").to_pylist(), batch.column("line").to_pylist()):
            if state is None or key != current:
                if state is not None:
                    yield pa.RecordBatch.from_pydict({"key": [current], "sha256": [state.hexdigest()]})
                current, state = key, hashlib.sha256()
            else:
                state.update(b"\n")
            state.update(line.encode())
    if state is not None:
        yield pa.RecordBatch.from_pydict({"key": [current], "sha256": [state.hexdigest()]})


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each repaired conversation: lines ``role:text`` in order, read as a stream and never held whole."""
    lines = repaired.select("key", "part", "place", F.concat("role", F.lit(":"), "text").alias("line"))
    ordered = lines.repartition("key").sortWithinPartitions("key", "part", "place").select("key", "line")
    return ordered.mapInArrow(_digest, f"key {repaired.schema['key'].dataType.simpleString()}, sha256 string")
