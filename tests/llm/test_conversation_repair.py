"""Cheapest repairs against a search over all edits, on turns made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from vitrina.llm import conversation_repair as repair

SCHEMA = "conv_id long, turn long, role string, text string, cost long, fault string"
ROLES = ["user", "assistant", "system", "tool", "user", "assistant"]
TEXTS = ["Fine.", "cut off", "", " \t", "Fine.", "Really?", "One more!"]


def faults(turns):
    seen, found = set(), []
    for role, text in turns:
        text_left = text.strip(repair.SPACE)
        found.append("blank" if not text_left else "duplicate" if (role, text) in seen else "truncated" if text_left[-1] not in ".!?" else None)
        seen.add((role, text))
    return found


def cheapest(turns):
    """(cost, audit, repaired turns) by trying edits in order of cost, then text."""
    found, heap = faults(turns), [(0, "", 0, ())]
    while True:
        cost, audit, place, kept = heapq.heappop(heap)
        initials = "".join(r[:1] for r, _ in kept)
        if place == len(turns) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, kept
        if not re.fullmatch("s?(ua)*u?", initials):
            continue
        for role in ("user", "assistant"):
            heapq.heappush(heap, (cost + 2, audit + "I", place, (*kept, (role, ""))))
        if place < len(turns):
            (old, text), fault = turns[place], found[place]
            heapq.heappush(heap, (cost + 3, audit + "D", place + 1, kept))
            if fault in (None, "truncated"):
                extra = fault == "truncated"
                if old[:1] in ("s", "u", "a"):
                    heapq.heappush(heap, (cost + extra, audit + "K", place + 1, (*kept, (old, text))))
                for role in ("user", "assistant"):
                    heapq.heappush(heap, (cost + 2 + extra, audit + "R", place + 1, (*kept, (role, text))))


def expected(turns):
    cost, audit, kept = cheapest(turns)
    lines = "\n".join(f"{role}:{text}" for role, text in kept)
    found = faults(turns)
    illegal = sum(a[:1] + b[:1] not in ("su", "ua", "au") for (a, _), (b, _) in zip(turns, turns[1:]))
    return (*[found.count(f) for f in ("blank", "duplicate", "truncated")], illegal, cost, audit, hashlib.sha256(lines.encode()).hexdigest())


def test_repairs_equal_a_search_over_all_edits(spark):
    chance = random.Random(5)
    conversations = {c: [(chance.choice(ROLES), chance.choice(TEXTS) + (str(i) if chance.random() < 0.3 else "")) for i in range(chance.randrange(8))] for c in range(150)}
    rows = [(c, i, role, text, 1, "x") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    frame = spark.createDataFrame(rows, SCHEMA).repartition(5)
    report = repair.repair_report(frame, spark.createDataFrame([(c,) for c in conversations], "conv_id long")).collect()
    assert len(report) == len(conversations)
    for row in report:
        assert tuple(row)[2:] == expected(conversations[row.conv_id]), conversations[row.conv_id]
        assert row.gaps == 0


@pytest.mark.parametrize("length", [0, 1, 2, 50, 1000])
def test_blocks_of_costs_give_one_total(length):
    codes = bytearray(random.Random(length).choices(range(12), k=length))
    edits, total = repair.Edits(codes), 0
    for _ in codes:
        total += sum(cost for _, cost, _ in edits.next_turn())
    total += sum(cost for _, cost, _ in edits.at_end())
    assert total == repair.Edits(codes).costs(0)[repair.NOTHING]
    assert len(edits.stored) <= length ** 0.5 + 2


def test_odd_turns(spark):
    rows = [(1, None, "user", "First."), (1, 2, None, "No role."), (1, 5, "assistant", None), (1, 5, "assistant", "Last."), (1, 5, "assistant", "Last."), (None, 1, "user", "Lost."), (2, None, None, None)]
    frame = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA)
    ids = spark.createDataFrame([(1,), (2,), (3,), (None,), (1,)], "conv_id long")
    report = {r.conv_id: r for r in repair.repair_report(frame, ids).collect()}
    assert set(report) == {1, 2, 3}
    assert (report[1].gaps, report[1].blank, report[1].duplicate, report[1].audit) == (2, 1, 1, "KDDKD")
    assert (report[2].gaps, report[2].blank, report[2].cost, report[2].audit) == (0, 1, 3, "D")
    assert (report[3].cost, report[3].audit, report[3].repaired_sha256) == (0, "", hashlib.sha256(b"").hexdigest())
    assert repair.repair_conversations(frame.where("false")).count() == 0
