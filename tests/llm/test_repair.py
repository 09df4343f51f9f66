"""Conversation repair against a search over all edits, on turns made up for the test."""

from __future__ import annotations

import heapq
import random
import re

from rosterflow.llm.repair import repair

TURNS = "conv_id long, turn long, role string, text string, gaps string"


def cheapest(rows: list[tuple[str, bool, bool]]) -> tuple[int, str, list[tuple[str, int | None]]]:
    """Cost, letters and result of the least edits of ``(role, to be deleted, truncated)``, taken from a queue by cost and letters."""
    queue = [(0, "", 0, ())]
    seen = set()
    while queue:
        cost, audit, at, kept = heapq.heappop(queue)
        roles = "".join(role[:1] or "-" for role, _ in kept)
        place = (at, re.sub("(ua)+", "ua", roles))
        if place in seen:
            continue
        seen.add(place)
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, list(kept)
        nexts = [(2, "I", at, (role, None)) for role in ("user", "assistant")]
        if at < len(rows):
            role, lost, cut = rows[at]
            nexts.append((3, "D", at + 1, None))
            if not lost:
                nexts += [(cut, "K", at + 1, (role, at)), (2 + cut, "R", at + 1, ("user", at)), (2 + cut, "R", at + 1, ("assistant", at))]
        for more, letter, then, turn in nexts:
            result = kept + ((turn,) if turn else ())
            if re.fullmatch("s?(ua)*u?", "".join(r[:1] or "-" for r, _ in result)):
                heapq.heappush(queue, (cost + more, audit + letter, then, result))
    raise AssertionError


def plain(turns: list[tuple]) -> tuple:
    turns = sorted(((t, r or "", x or "") for t, r, x in turns), key=lambda row: (row[0] is not None, row[0] or 0, row[1], row[2]))
    faults, seen = [], set()
    for _, role, text in turns:
        marks = re.findall(r"[^\x20\x09-\x0D]", text)
        faults.append("blank" if not marks else "duplicate" if (role, text) in seen else "" if marks[-1] in ".!?" else "truncated")
        seen.add((role, text))
    cost, audit, kept = cheapest([(role, fault in ("blank", "duplicate"), fault == "truncated") for (_, role, _), fault in zip(turns, faults, strict=True)])
    numbers = {t for t, _, _ in turns if t is not None}
    pairs = [a[1][:1] + b[1][:1] for a, b in zip(turns, turns[1:])]
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(pair not in ("su", "ua", "au") for pair in pairs), cost, audit, [(role, "" if at is None else turns[at][2]) for role, at in kept])


def made_up_conversations() -> dict[int | None, list[tuple]]:
    draw = random.Random(3)
    roles = ["user", "assistant", "user", "assistant", "system", "tool", "", None]
    texts = ["Yes.", "No!", "Why", "And\n then? \t", "", " \r\n", None, "été.", "\U0001f600"]
    found = {i: [(draw.choice([None, *range(9)]), draw.choice(roles), draw.choice(texts)) for _ in range(draw.randint(1, 9))] for i in range(400)}
    found[400] = [(i, ("user", "assistant")[i % 2], f"Part {i}.") for i in range(8)]
    found[None] = [(None, None, None)]
    return found


def test_repairs_are_the_cheapest_and_first_in_order(spark):
    conversations = made_up_conversations()
    rows = [(i, *turn, "extra") for i, turns in conversations.items() for turn in turns]
    got = {r.conv_id: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit, [tuple(t) for t in r.repaired])
           for r in repair(spark.createDataFrame(rows, TURNS).repartition(3)).collect()}
    assert got == {i: plain(turns) for i, turns in conversations.items()}


def test_long_conversations_and_empty_tables(spark):
    long = spark.range(60_000).selectExpr("1L conv_id", "id turn", "if(id % 2 = 0, 'user', 'assistant') role", "concat('Line ', id, '.') text").where("turn != 30001")
    [row] = repair(long).collect()
    assert (row.gaps, row.cost, row.illegal, len(row.repaired)) == (1, 2, 1, 60_000)
    assert row.audit == "K" * 30_001 + "I" + "K" * 29_998
    assert repair(spark.createDataFrame([], TURNS)).collect() == []
