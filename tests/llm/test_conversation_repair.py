"""Repairs against a search over all edits, on short conversations made up for these tests."""

from __future__ import annotations

import hashlib
import heapq
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from txnscope.llm import conversation_repair as repair

SCHEMA = "conv_id long, turn long, role string, text string, part int"
# Made-up turns, some of them broken on purpose.
TEXTS = ["Fine.", "Sure!", "cut off", "", " \n", None, "Why? ", "Ça va."]
ROLES = ["user", "assistant", "system", "tool", "", None, "user", "assistant"]


def made_rows(conversations: int, longest: int) -> list[tuple]:
    draw, rows = np.random.default_rng(3), []
    for conversation in range(conversations):
        for turn in range(draw.integers(1, longest)):
            number = None if draw.random() < 0.05 else int(turn + 2 * (draw.random() < 0.1))
            rows.append((conversation, number, ROLES[draw.integers(8)], TEXTS[draw.integers(8)], 1))
    return rows


def cheapest(turns: list[tuple]) -> tuple[int, str, str]:
    """Least (cost, edits) by walking through all edits in order of cost; and the text of the result."""
    queue, done = [(0, "", 0, "", ())], set()
    while True:
        cost, edits, at, roles, kept = heapq.heappop(queue)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edits, "\n".join(kept)
        state = at, roles[:1] == "s", roles[-1:]
        if state in done:
            continue
        done.add(state)
        options = [(5, "I", at, new[0], f"{new}:") for new in ("user", "assistant")]
        if at < len(turns):
            role, text, fault = turns[at]
            extra = 5 * (fault == "truncated")
            options.append((2, "D", at + 1, "", None))
            if fault not in ("blank", "duplicate"):
                options += [(extra, "K", at + 1, role[:1], f"{role}:{text}")] * bool(role)
                options += [(1 + extra, "R", at + 1, new[0], f"{new}:{text}") for new in ("user", "assistant")]
        for price, edit, to, letter, line in options:
            if re.fullmatch("s?(ua)*u?", roles + letter):
                heapq.heappush(queue, (cost + price, edits + edit, to, roles + letter, kept + ((line,) if line else ())))


def expected(rows: list[tuple]) -> dict:
    out = {}
    for key in {r[0] for r in rows}:
        own = [(t, r or " " if r is None else r, " " if x is None else x) for k, t, r, x, _ in rows if k == key]
        own.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], hashlib.sha256(r[2].encode()).digest()))
        turns, seen = [], set()
        for _, role, text in own:
            bare = text.rstrip(" \t\n\x0b\x0c\r")
            fault = "blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else ""
            seen.add((role, text))
            turns.append((role, text, fault))
        numbers = [t for t, *_ in own if t is not None]
        gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
        illegal = sum((a[0][:1] or " ") + (b[0][:1] or " ") not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
        faults = [sum(f == name for *_, f in turns) for name in ("blank", "duplicate", "truncated")]
        cost, edits, text = cheapest(turns)
        out[key] = (gaps, *faults, illegal, cost, edits, hashlib.sha256(text.encode()).hexdigest())
    return out


def answer(turns) -> dict:
    repairs = repair.find_repairs(turns)
    digests = repair.conversation_digests(repair.repaired_turns(turns, repairs))
    rows = repair.report(repairs).join(digests, "key", "left").collect()
    nothing = hashlib.sha256(b"").hexdigest()
    return {r["key"]: (*[r[c] for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "edits")], r["sha256"] or nothing) for r in rows}


@pytest.mark.parametrize("conversations, longest", [(150, 9), (3, 60)])
def test_equals_a_search_over_all_edits(spark, conversations, longest):
    rows = made_rows(conversations, longest)
    turns = spark.createDataFrame(rows + rows[5:8], SCHEMA).repartition(4)
    assert answer(turns) == expected(rows + rows[5:8])


def test_empty_table_and_turns_of_no_conversation(spark):
    assert answer(spark.createDataFrame([], SCHEMA)) == {}
    assert answer(spark.createDataFrame([(None, 1, "user", "Hello.", 1)], SCHEMA)) == {}


def test_sound_conversations_stay_as_they_are():
    assert repair.parse("suaua")[repair.START, repair.ASSISTANT] == (0, "KKKKK")
    assert repair.parse("ua" * 500)[repair.START, repair.ASSISTANT] == (0, "K" * 1000)
