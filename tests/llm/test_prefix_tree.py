"""The tree of conversations against one made of plain dictionaries, on turns made up for the test."""

from __future__ import annotations

import hashlib
import random

import pytest

from rosterflow.llm import prefix_tree
from rosterflow.llm.scratch import Scratch

TURNS = "conv_id long, turn long, role string, text string, node string, t long"


def plain(conversations: dict[int, tuple]) -> set[tuple]:
    """``conversations`` maps ids to tuples of (role, text)."""
    members = {}
    for i, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], []).append(i)
    children, leaves, saved = dict.fromkeys(members, 0), dict.fromkeys(members, 0), dict.fromkeys(members, 0)
    for turns in sorted(members, key=len, reverse=True):
        leaves[turns] = leaves[turns] or 1
        saved[turns] += (len(members[turns]) - 1) * (len(turns[-1][1].split()) if turns else 0)
        if turns:
            above = turns[:-1]
            children[above], leaves[above], saved[above] = children[above] + 1, leaves[above] + leaves[turns], saved[above] + saved[turns]
    ends = {turns: ",".join(str(i) for i in sorted(ids) if conversations[i] == turns) for turns, ids in members.items()}
    return {(min(ids), len(turns), min(members[turns[:-1]]) if turns else None, len(ids), children[turns], leaves[turns], saved[turns],
             hashlib.sha256(ends[turns].encode()).hexdigest()) for turns, ids in members.items()}


def nodes(spark, conversations: dict[int, tuple]) -> list[tuple]:
    rows = [(i, None if n == 0 else n, role or None, text or None, "extra", 1) for i, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    ids = spark.createDataFrame([(i,) for i in conversations], "conv_id long")
    return [tuple(r) for r in prefix_tree.prefix_tree(spark.createDataFrame(rows, TURNS).repartition(3), ids, Scratch(spark)).collect()]


@pytest.mark.parametrize("run_rows", [prefix_tree.RUN_ROWS, 7, 1])
def test_tree_is_that_of_plain_dictionaries(spark, monkeypatch, run_rows):
    monkeypatch.setattr(prefix_tree, "RUN_ROWS", run_rows)
    draw = random.Random(4)
    said = [("user", "Hi there"), ("assistant", "Hi there"), ("user", "what  is\n this"), ("", ""), ("user", "é \U0001f600 x")]
    conversations = {i: tuple(draw.choices(said, (8, 3, 2, 1, 1), k=draw.randint(0, 6))) for i in range(-5, 300)}
    conversations |= {i: (("user", "the same"),) * 2 for i in range(300, 450)}
    conversations |= {1000 + i: (("user", "Hi there"), ("assistant", f"reply {i}")) for i in range(300)}
    got = nodes(spark, conversations)
    assert len(got) == len(set(got))
    assert set(got) == plain(conversations)


def test_long_and_missing_conversations(spark):
    long = {1: tuple(("user", f"line {i}") for i in range(5_000)), 2: tuple(("user", f"line {i}") for i in range(4_000))}
    assert set(nodes(spark, long)) == plain(long)
    assert nodes(spark, {}) == []


def test_branches_find_every_byte_in_every_layout():
    order = random.Random(1).sample(range(256), 256)
    branches = prefix_tree.Branches()
    for count, byte in enumerate(order):
        assert branches.find(byte) is None
        branches.add(byte, prefix_tree.Node(bytes([byte])))
        assert all(branches.find(other).edge == bytes([other]) for other in order[:count + 1])
        assert len(list(branches)) == count + 1
