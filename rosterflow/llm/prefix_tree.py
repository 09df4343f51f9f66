"""The tree of all conversations: those that begin with the same turns share them.

A turn is named by 16 bytes, so a conversation is a string of bytes and the tree is a
radix tree over those.  Sorted by their bytes, the conversations under any node stand
side by side: each task takes runs of that order and builds a tree of each.  Only
nodes on a run's first or last conversation can go on in another run; what the runs
know of those is put together at the end.  So a first turn, or a whole conversation, that a
third of all share is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.llm.scratch import Scratch

#: Bytes that name a turn.
WIDTH = 16
#: Most conversations in the tree of one run, and most bytes of theirs (a longer one has a run of its own).
RUN_ROWS, RUN_BYTES = 8_192, 64 << 20
FIGURES = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
#: ``node`` and ``parent`` name nodes that other runs may hold too, ``ends`` lists the conversations that end there.
PARTS = f"{FIGURES}, node string, parent string, words long, ends string, first_end long"


class Branches:
    """Child nodes by their first byte, in a layout that fits their number.

    Up to 4 and up to 16 children have their bytes in a sorted row, up to 48 an index
    of all bytes, and more have one place for each byte.
    """

    __slots__ = ("index", "nodes", "room")
    NONE = 255

    def __init__(self):
        self.index, self.nodes, self.room = bytearray(), [], 4

    def find(self, byte: int) -> Node | None:
        if self.room == 256:
            return self.nodes[byte]
        slot = self.index.find(byte) if self.room <= 16 else self.index[byte]
        return None if slot in (-1, self.NONE) else self.nodes[slot]

    def add(self, byte: int, node: Node) -> None:
        if self.room < 256 and len(self.nodes) == self.room:
            self._grow()
        if self.room == 256:
            self.nodes[byte] = node
        elif self.room == 48:
            self.index[byte] = len(self.nodes)
            self.nodes.append(node)
        else:
            slot = sum(other < byte for other in self.index)
            self.index.insert(slot, byte)
            self.nodes.insert(slot, node)

    def _grow(self) -> None:
        if self.room == 16:
            index = bytearray([self.NONE]) * 256
            for slot, byte in enumerate(self.index):
                index[byte] = slot
            self.index = index
        elif self.room == 48:
            self.nodes = [None if slot == self.NONE else self.nodes[slot] for slot in self.index]
        self.room = {4: 16, 16: 48, 48: 256}[self.room]

    def __iter__(self) -> Iterator[Node]:
        return (node for node in self.nodes if node is not None)


class Node:
    """``edge`` holds the bytes below the one by which the parent finds this node; ``end`` is what ends here."""

    __slots__ = ("edge", "branches", "end")

    def __init__(self, edge: bytes, end: Sequence | None = None):
        self.edge, self.end, self.branches = edge, end, Branches()


class Sequence:
    """All conversations of a run that have the same turns."""

    __slots__ = ("key", "words", "ids")

    def __init__(self, key: bytes, words: list[int], ids: list[int]):
        self.key, self.words, self.ids = key, words, ids


def shared(a: bytes, b: bytes) -> int:
    """How many bytes ``a`` and ``b`` begin with in common."""
    n = min(len(a), len(b))
    differ = int.from_bytes(a[:n], "big") ^ int.from_bytes(b[:n], "big")
    return n - (differ.bit_length() + 7) // 8


def insert(root: Node, sequence: Sequence) -> None:
    node, key, at = root, sequence.key, 0
    while True:
        if not key.startswith(node.edge, at):
            same = shared(node.edge, key[at:at + len(node.edge)])
            lower = Node(node.edge[same + 1:], node.end)
            lower.branches, node.branches = node.branches, Branches()
            node.branches.add(node.edge[same], lower)
            node.edge, node.end = node.edge[:same], None
        at += len(node.edge)
        if at == len(key):
            node.end = sequence
            return
        child = node.branches.find(key[at])
        if child is None:
            node.branches.add(key[at], Node(key[at + 1:], sequence))
            return
        node, at = child, at + 1


def _names(key: bytes) -> list[str]:
    """A name for each beginning of whole turns of ``key``, the empty one included."""
    state, names = sha256(), []
    for at in range(0, len(key) + 1, WIDTH):
        names.append(state.hexdigest())
        state.update(key[at:at + WIDTH])
    return names


def _ids_digest(ids: list[int]) -> str:
    return sha256(",".join(map(str, ids)).encode()).hexdigest()


NO_ENDS = _ids_digest([])


def run_nodes(sequences: list[Sequence]) -> Iterator[tuple]:
    """Build the tree of one run and give its nodes, as rows of ``PARTS``."""
    first, last = sequences[0].key, sequences[-1].key
    names = [_names(first), _names(last)]
    root = Node(b"")
    for sequence in sequences:
        insert(root, sequence)

    # top down: every node with its parent's number, the byte depths between which it lies, and the last holder of a whole turn
    order, stack = [], [(root, -1, -1)]
    while stack:
        node, parent, top = stack.pop()
        bottom = top + 1 + len(node.edge)
        order.append((node, parent, top, bottom))
        stack += [(child, len(order) - 1, bottom) for child in node.branches]
    holds = [bottom // WIDTH > top // WIDTH for _, _, top, bottom in order]
    above = []
    for _, parent, _, _ in order:
        above.append(parent if parent < 0 or holds[parent] else above[parent])

    # bottom up: members, then what lies below
    members, smallest, sample = [0] * len(order), [None] * len(order), [None] * len(order)
    for i in range(len(order) - 1, -1, -1):
        node, parent, _, _ = order[i]
        if node.end:
            members[i] += len(node.end.ids)
            smallest[i] = min(node.end.ids[0], smallest[i] if smallest[i] is not None else node.end.ids[0])
            sample[i] = node.end
        if parent >= 0:
            members[parent] += members[i]
            smallest[parent] = smallest[i] if smallest[parent] is None else min(smallest[i], smallest[parent])
            sample[parent] = sample[i]
    below = [(0, 0, 0)] * len(order)
    for i in range(len(order) - 1, -1, -1):
        node, parent, top, bottom = order[i]
        key, words = sample[i].key, sample[i].words
        common = [shared(key, first) // WIDTH, shared(key, last) // WIDTH]
        children, leaves, saved = below[i]
        highest = top // WIDTH + 1
        for depth in range(bottom // WIDTH, highest - 1, -1):
            ends = node.end.ids if node.end and depth * WIDTH == bottom else []
            holder = i if depth > highest else above[i]
            side = next((names[s] for s in (0, 1) if common[s] >= depth), None)
            word = words[depth - 1] if depth else 0
            if side:
                yield (smallest[i], depth, None, members[i], children, leaves, saved, None, side[depth], side[depth - 1] if depth else None,
                       word, ",".join(map(str, ends)) if ends else None, ends[0] if ends else None)
                children = leaves = saved = 0
                continue
            leaves, saved = leaves or 1, saved + (members[i] - 1) * word
            outer = next((names[s][depth - 1] for s in (0, 1) if common[s] >= depth - 1), None)
            yield (smallest[i], depth, None if outer else smallest[holder], members[i], children, leaves, saved,
                   _ids_digest(ends) if ends else NO_ENDS, None, outer, word, None, None)
            children = 1
        if parent >= 0:
            below[parent] = tuple(a + b for a, b in zip(below[parent], (children, leaves, saved), strict=True))


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)


def _schema(ddl: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "string": pa.string()}
    return pa.schema([(name, kinds[kind]) for name, kind in (column.split() for column in ddl.split(", "))])


def _build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the sorted conversations of a task into runs and give the nodes of each."""
    schema = _schema(PARTS)

    def nodes(run: list[Sequence]) -> Iterator[pa.RecordBatch]:
        rows = []
        for row in run_nodes(run):
            rows.append(row)
            if len(rows) == 10_000:
                yield _batch(rows, schema)
                rows = []
        if rows:
            yield _batch(rows, schema)

    run, count, size = [], 0, 0
    for batch in batches:
        for key, conv_id, words in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if count == RUN_ROWS or size and size + len(key) > RUN_BYTES:
                yield from nodes(run)
                run, count, size = [], 0, 0
            if run and run[-1].key == key:
                run[-1].ids.append(conv_id)
            else:
                run.append(Sequence(key, words, [conv_id]))
                size += len(key)
            count += 1
    if run:
        yield from nodes(run)


def _join_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put together what several runs know of a node; the deepest nodes come first, and a node's parts side by side."""
    schema = _schema(f"{FIGURES}, node string, parent string")
    below = {}
    rows = (row for batch in batches for part in range(len(batch)) for row in batch.slice(part, 1).to_pylist())
    for (depth, node), parts in groupby(rows, lambda row: (row["depth"], row["node"])):
        children, leaves, saved = below.pop(node, (0, 0, 0))
        smallest, members, ends, ended = None, 0, sha256(), False
        for part in parts:
            smallest = part["conv_id"] if smallest is None else min(smallest, part["conv_id"])
            members, children = members + part["n_convs"], children + part["n_children"]
            leaves, saved = leaves + part["n_leaves"], saved + part["saved_tokens"]
            if part["ends"]:
                ends.update(("," * ended + part["ends"]).encode())
                ended = True
        leaves, saved = leaves or 1, saved + (members - 1) * part["words"]
        if depth:
            below[part["parent"]] = tuple(a + b for a, b in zip(below.get(part["parent"], (0, 0, 0)), (1, leaves, saved), strict=True))
        yield _batch([(smallest, depth, None, members, children, leaves, saved, ends.hexdigest(), node, part["parent"])], schema)


def prefix_tree(turns: DataFrame, conversations: DataFrame, scratch: Scratch) -> DataFrame:
    """All nodes of the tree of ``conversations``, whose ``turns`` have ``conv_id``, ``turn``, ``role`` and ``text``.

    A node stands for the first ``depth`` turns that ``n_convs`` conversations share; the
    smallest id among those and the depth name it, and ``parent_conv_id`` with the depth
    above names its parent.  ``n_children`` and ``n_leaves`` count the nodes right below, and the
    childless ones in its subtree.  ``saved_tokens`` are the words that the subtree
    need not repeat.  ``ends_sha256`` is a digest of the ascending ids, joined by commas, of the conversations that end at the node.

    Turns follow each other by ``turn`` (NULL first), ties by a digest of role and text; NULL
    roles and texts are empty; repeated rows are further turns.  Conversations
    without turns end at the root.  Rows without an id belong to no conversation.
    Extra columns are ignored; an empty table gives no rows, not even a root.
    """
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    name = F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256), 1, 2 * WIDTH)
    said = turns.select("conv_id", F.struct("turn", name.alias("name"), F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).alias("words")).alias("t"))
    ids = conversations.select("conv_id", F.lit(None).cast(said.schema["t"].dataType).alias("t"))
    gathered = said.unionByName(ids).where("conv_id is not null").groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("t"))
    keys = scratch.save(gathered.select(F.unhex(F.array_join("t.name", "")).alias("key"), "conv_id", F.col("t.words").alias("words")), "keys")
    parts = keys.repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id").mapInArrow(_build, PARTS)
    parts = scratch.save(parts, "parts")

    # a run adds the turns of two conversations at most to the nodes that one task puts together
    edges = parts.where("node is not null").repartition(1).sortWithinPartitions(F.desc("depth"), "node", "first_end")
    edges = scratch.save(edges.mapInArrow(_join_runs, f"{FIGURES}, node string, parent string"), "edges")
    inner = parts.where("node is null").select(edges.columns)
    below_edges = inner.where("parent is not null").unionByName(edges).drop("parent_conv_id")
    parents = edges.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    columns = [column.split()[0] for column in FIGURES.split(", ")]
    return inner.where("parent is null").select(columns).unionByName(below_edges.join(parents, "parent", "left").select(columns))
