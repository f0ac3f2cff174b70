"""The trie against one built opening by opening, on turns made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from vitrina.llm import conversation_trie as tries

SCHEMA = "conv_id long, turn long, role string, text string, node int, depth string, path double"


def brute_force(conversations):
    """The report's rows, from every opening of every conversation."""
    members, ends = defaultdict(set), defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].add(conv_id)
        ends[tuple(turns)].append(conv_id)
    rows = set()
    for opening, convs in members.items():
        below = [o for o in members if o[: len(opening)] == opening]
        children = [o for o in below if len(o) == len(opening) + 1]
        leaves = [o for o in below if not any(len(p) == len(o) + 1 and p[:-1] == o for p in below)]
        saved = sum((len(members[o]) - 1) * len(o[-1][1]) for o in below if o)
        named = ",".join(map(str, sorted(ends[opening])))
        rows.add((min(convs), len(opening), min(members[opening[:-1]]) if opening else None, len(convs), len(children),
                  len(leaves), saved, hashlib.sha256(named.encode()).hexdigest()))
    return rows


def frame(spark, conversations):
    rows = [(c, i, role, text, 7, "x", 0.5) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    return spark.createDataFrame(rows, SCHEMA).repartition(6), spark.createDataFrame([(c,) for c in conversations], "conv_id long")


@pytest.mark.parametrize("held", [1_000_000, 3])
def test_report_equals_brute_force(spark, held, monkeypatch):
    monkeypatch.setattr(tries, "TRIE_TURNS", held)
    chance = random.Random(held)
    conversations = {-5: [], 2 ** 60: [("user", "é𝄞")] * 20}
    for c in range(250):
        older = chance.choice(list(conversations.values()))
        fresh = [(chance.choice(["user", "assistant"]), chance.choice(["yes", "no", ""])) for _ in range(chance.randrange(9))]
        conversations[c * 3000] = older[: chance.randrange(21)] + fresh
    report = tries.trie_report(*frame(spark, conversations)).collect()
    assert len(report) == len(set(report)) and set(map(tuple, report)) == brute_force(conversations)


def test_exit_nodes_are_found():
    chance = random.Random(3)
    trie, texts = tries.ZFastTrie(), set()
    for i in range(2000):
        text = "".join(chance.choices("ab", k=chance.randrange(1, 14)))
        path = [tries.ROOT, *(text[:d].encode() for d in range(1, len(text) + 1))]
        known = max((d for d in range(len(text) + 1) if any(t[:d] == text[:d] for t in texts)), default=0)
        node = trie.exit_node(path)
        assert node.start < known <= node.end or known == node.end, (i, text)
        assert all(node.path[d] == path[d] for d in range(1, known + 1))
        trie.insert(path, [0] * len(path), 1, i)
        texts.add(text)


def test_odd_turns(spark):
    rows = [(1, None, None, None), (1, 3, "user", "Hi."), (2, 1, "", ""), (2, 2, "user", "Hi."), (2, 2, "user", "Hi."), (None, 1, "user", "Lost.")]
    turns = spark.createDataFrame([(*r, 7, "x", 0.5) for r in rows], SCHEMA)
    ids = spark.createDataFrame([(1,), (2,), (2,), (None,), (9,)], "conv_id long")
    report = set(map(tuple, tries.trie_report(turns, ids).collect()))
    assert report == brute_force({1: [("", ""), ("user", "Hi.")], 2: [("", ""), ("user", "Hi."), ("user", "Hi.")], 9: []})
    assert tries.trie_report(turns.where("false"), ids.where("false")).count() == 0
