"""Repair the structure of conversations with the fewest, cheapest edits.

A sound conversation is empty, or an optional system turn followed by user and
assistant turns in alternation.  A walk over each conversation's turns decides
for every turn whether to keep, rerole or delete it, and where to insert one.
A first pass finds what the cheapest rest costs from every place of the walk.
Among the cheapest walks the one whose edits read first in the alphabet is taken:
edits are ranked by the text of the 1, 2, 4, ... edits that follow them, each rank
made of two ranks of half the length, and pointers that double alike read the walk.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\f\r"
#: Edits in the order of their letters.
DELETE, INSERT, KEEP, REROLE = range(4)
LETTERS = np.array(["D", "I", "K", "R"])
COSTS = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}
TRUNCATED_COST = 1
#: Places of the walk: at the start, after a system, a user and an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The place after a turn of the role that the grammar wants next.
WANTED = np.array([USER, USER, ASSISTANT, USER])
#: The place after a kept turn, by place and by the initial of its role (s, u, a, other); -1 where it may not stand.
KEPT = np.array([[SYSTEM, USER, -1, -1], [-1, USER, -1, -1], [-1, -1, ASSISTANT, -1], [-1, USER, -1, -1]])
#: What the end of the turns costs at each place: missing turns are inserted.
END_COSTS = np.array([0, 4, 2, 0])
ROLES = pa.array([None, None, "user", "assistant"])
FAR = 1 << 40

REPAIRED = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
            "repaired array<struct<role: string, text: string>>")


def remaining_costs(initial: np.ndarray, lost: np.ndarray, cut: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """What the cheapest rest costs before each turn, by place; each conversation has one row more, for its end.

    ``initial``, ``lost`` and ``cut`` (role, to be deleted, truncated) have that row too; ``ends`` numbers the end rows.
    """
    costs = np.zeros((len(initial), 4), np.int64)
    costs[ends] = END_COSTS
    lengths = np.diff(ends, prepend=-1) - 1
    order = np.argsort(-lengths, kind="stable")
    ends, lengths = ends[order], lengths[order]
    for back in range(1, lengths.max(initial=0) + 1):
        row = ends[:np.searchsorted(-lengths, -back, "right")] - back
        after, keep = costs[row + 1], KEPT[:, initial[row]].T
        kept = np.where(keep < 0, FAR, np.take_along_axis(after, np.maximum(keep, 0), 1) + COSTS[KEEP])
        stays = np.minimum(kept, after[:, WANTED] + COSTS[REROLE]) + cut[row, None] * TRUNCATED_COST + lost[row, None] * FAR
        best = np.minimum(stays, after + COSTS[DELETE])
        for _ in range(2):  # a third insertion in a row would only lead back
            best = np.minimum(best, best[:, WANTED] + COSTS[INSERT])
        costs[row] = best
    return costs


def cheapest_edits(costs: np.ndarray, initial: np.ndarray, lost: np.ndarray, cut: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All edits that lie on a cheapest walk, as ``node * 4 + edit``, and the node that each leads to.

    A node is ``row * 4 + place``.
    """
    row, place = np.divmod(np.arange(costs.size), 4)
    last = np.zeros(len(initial), bool)
    last[ends] = True
    last, charge = last[row], cut[row] * TRUNCATED_COST + lost[row] * FAR
    keep = KEPT[place, initial[row]]
    below = np.minimum(row + 1, len(initial) - 1) * 4
    flat, targets, optimal = costs.ravel(), np.zeros((costs.size, 4), np.int64), np.zeros((costs.size, 4), bool)
    for edit, target, cost, may in (
            (DELETE, below + place, COSTS[DELETE], ~last), (INSERT, row * 4 + WANTED[place], COSTS[INSERT], True),
            (KEEP, below + np.maximum(keep, 0), COSTS[KEEP] + charge, ~last & (keep >= 0)),
            (REROLE, below + WANTED[place], COSTS[REROLE] + charge, ~last)):
        targets[:, edit], optimal[:, edit] = target, may & (flat == cost + flat[target])
    edits = np.flatnonzero(optimal)
    return edits, targets.ravel()[edits]


def least_walks(edits: np.ndarray, targets: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The walk of each start node whose letters come first: for every step its start's number and its edit.

    Ranks of ``2 ** k`` letters and pointers ``2 ** k`` edits ahead take as many passes as the longest walk has binary digits.
    """
    end = len(edits)  # stands for the end of a walk, which ranks before every letter
    nodes = edits // 4
    first = np.searchsorted(nodes, targets)  # edits of a node lie together, least letter first
    ahead = np.append(np.where(nodes[np.minimum(first, end - 1)] == targets, first, end) if end else first, end)
    ranks, pointers = np.append(edits % 4 + 1, 0), [ahead]
    while (ahead < end).any():
        ranks = np.unique(ranks * (end + 5) + ranks[ahead], return_inverse=True)[1]
        ahead = ahead[ahead]
        pointers.append(ahead)
    low, high = np.searchsorted(nodes, starts), np.searchsorted(nodes, starts, "right")
    at, choices = low.copy(), high - low
    for other in range(1, choices.max(initial=0)):
        rival = np.minimum(low + other, end)
        at = np.where((choices > other) & (ranks[rival] < ranks[at]), rival, at)
    at, walk, step = np.where(choices > 0, at, end), np.arange(len(starts)), np.zeros(len(starts), np.int64)
    walk, step, at = walk[at < end], step[at < end], at[at < end]
    for k, pointer in enumerate(pointers):
        on = pointer[at]
        more = on < end
        walk, step, at = np.append(walk, walk[more]), np.append(step, step[more] + (1 << k)), np.append(at, on[more])
    order = np.lexsort((step, walk))
    return walk[order], edits[at[order]]


def _lists(walk: np.ndarray, n: int) -> np.ndarray:
    return np.searchsorted(walk, np.arange(n + 1)).astype(np.int32)


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repair a batch of conversations at once: all their turns lie in flat arrays."""
    for batch in batches:
        turns, n = batch.column(2), len(batch)
        flat = turns.flatten()
        role, text = (flat.field(name) for name in ("role", "text"))
        blank, cut = (flat.field(name).to_numpy(zero_copy_only=False) for name in ("blank", "cut"))
        lengths = pc.list_value_length(turns).to_numpy().astype(np.int64)
        conversation = np.repeat(np.arange(n), lengths)
        said = [column.dictionary_encode() for column in (role, text)]
        said = [column.indices.to_numpy().astype(np.int64) for column in said]
        again = np.ones(len(flat), bool)
        again[np.unique(np.stack([conversation, *said]), axis=1, return_index=True)[1]] = False
        again &= ~blank
        cut = cut & ~again & ~blank
        initial = pc.index_in(pc.utf8_slice_codeunits(role, 0, 1), pa.array(["s", "u", "a"])).fill_null(3).to_numpy()
        same = conversation[1:] == conversation[:-1]
        legal = np.isin(initial[:-1] * 4 + initial[1:], [1, 6, 9])  # su, ua, au

        row, ends = np.arange(len(flat)) + conversation, np.cumsum(lengths + 1) - 1  # a conversation has one row more, for its end
        padded = [np.zeros(len(flat) + n, np.int64) for _ in range(3)]
        for place, values in zip(padded, (initial, again | blank, cut), strict=True):
            place[row] = values
        costs = remaining_costs(*padded, ends)
        starts = (ends - lengths) * 4
        walk, edits = least_walks(*cheapest_edits(costs, *padded, ends), starts)
        node, edit = np.divmod(edits, 4)
        audit = pa.array(["".join(letters) for letters in np.split(LETTERS[edit], _lists(walk, n)[1:-1])][:n], pa.string())

        left = edit != DELETE
        walk, node, edit = walk[left], node[left], edit[left]
        turn = node // 4 - walk
        own = pa.array(np.where(edit == INSERT, 0, turn), mask=edit == INSERT)
        roles = pc.if_else(pa.array(edit == KEEP), role.take(own), ROLES.take(pa.array(WANTED[node % 4])))
        repaired = pa.StructArray.from_arrays([roles, text.take(own).fill_null("")], ["role", "text"])
        counts = [np.bincount(conversation[which], minlength=n) for which in (blank, again, cut)]
        counts.append(np.bincount(conversation[1:][same & ~legal], minlength=n))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), *(pa.array(count, pa.int64()) for count in counts), pa.array(costs.ravel()[starts], pa.int64()),
             audit, pa.ListArray.from_arrays(pa.array(_lists(walk, n)), repaired)],
            names=["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired"])


def repair(turns: DataFrame) -> DataFrame:
    """Find the faults of conversations and repair them.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; a conversation's rows
    follow each other by ``turn`` (NULL first), ties by role and text.  The first
    fault of a row counts: blank, duplicate (role and text came before), truncated (does not end a sentence).
    Blank and duplicate rows are deleted.  Returns per conversation ``gaps``
    (turn numbers missing between its least and greatest), the number of each
    fault, ``illegal`` (neighbours whose roles may not follow each other), ``cost``,
    ``audit`` (the edits' letters) and ``repaired``, its sound turns.

    NULL roles and texts are blank ones; a role counts by its first letter, and one
    that is empty may not stay.  NULL ids form one conversation.  Extra columns
    are ignored; an empty table gives no rows.  Since the result holds a
    conversation in one row, its text may not exceed 2 GB.
    """
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    written = F.rtrim(text, F.lit(SPACE))
    rows = turns.select("conv_id", F.struct("turn", role.alias("role"), text.alias("text"), (written == "").alias("blank"),
                                            (~F.right(written, F.lit(1)).isin(".", "!", "?")).alias("cut")).alias("t"))
    gathered = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("turns"))
    known = F.filter("turns.turn", lambda turn: turn.isNotNull())
    gaps = F.coalesce(F.array_max(known) - F.array_min(known) + 1 - F.size(F.array_distinct(known)), F.lit(0).cast("long"))
    return gathered.select("conv_id", gaps.alias("gaps"), "turns").mapInArrow(_repair, REPAIRED)
