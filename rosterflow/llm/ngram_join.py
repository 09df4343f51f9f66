"""Join documents whose sets of word shingles overlap, and group what the links connect.

Two sets can only reach the similarity if few shingles of either are missing in the
other.  So of each set only a prefix is indexed: its rarest shingles, in an order that
all documents share, just enough that one of them must be common.  A shingle that many
documents have says little by itself; such frequent ones are indexed in pairs, and the
prefix is extended until a common pair is certain, too.  What shares an entry of the
index, and neither its size nor its shingles of smallest hash rule out, is then
compared shingle by shingle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.llm.components import connected
from rosterflow.llm.scratch import Scratch
from rosterflow.llm.words import hashed_words, mix, slices, text_bytes

#: A shingle that more different sets than this have is frequent.
FREQUENT = 32
#: Sets that share an entry with up to so many are paired one by one; in larger entries, mostly near copies, all hang together.
PAIRED = 8
#: Shingles that one task compares.
SHINGLES_IN_TASK = 4_000_000
#: Up to so many candidates, their ids (8 bytes each) are sent to all executors to leave other texts out of the shuffle.
SENT_CANDIDATES = 4_000_000
_SPAN = 1 << 63


def shingle_sets(column: pa.Array, words: int) -> list[np.ndarray]:
    """Sorted distinct 63-bit shingle hashes of each row; a shorter text is one shingle, an empty one none."""
    hashes, rows = hashed_words(*text_bytes(column))
    runs = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
    for i in range(words):
        runs = mix(runs + hashes[i:i + len(runs)] + np.uint64(i + 1))
    runs >>= np.uint64(1)
    sets = []
    for a, b in zip(rows[:-1].tolist(), rows[1:].tolist(), strict=True):
        if b - a >= words:
            sets.append(np.unique(runs[a:b - words + 1]))
        else:
            short = np.full(min(1, b - a), b - a, np.uint64)
            for i in range(a, b):
                short = mix(short + hashes[i:i + 1])
            sets.append(short >> np.uint64(1))
    return sets


def allowed_misses(size: int, percent: int) -> int:
    """Most shingles of a set that a set linked with it can lack."""
    return size * (100 - percent) // 100


def pair_classes(size: int) -> int:
    """Classes that frequent shingles are dealt into; pairs are formed within a class."""
    return max(1, (1 << (size.bit_length() - 1)) // 16)


def index_entries(size: int, rare: int, shared: list[tuple[int, int, int]], percent: int) -> set[int]:
    """Entries of a set in the index.

    ``rare`` shingles that no other set has come first in the common order and
    need no entry.  ``shared`` has the others in that order: (late, sets, hash).
    A missing shingle costs one single entry, or one of the pairs' classes one
    member, so the prefix ends where more than the allowed misses are covered.
    Sets that can be linked have sizes near each other: each set is entered for
    the number of classes of its own size and of the smallest it can be linked
    with.
    """
    entries: set[int] = set()
    need = allowed_misses(size, percent) + 1
    for classes in {pair_classes(size), pair_classes(max(1, -(-size * percent // 100)))}:
        covered, members = rare, {}
        for _, sets, shingle in shared:
            if covered >= need:
                break
            if sets <= FREQUENT:
                entries.add(shingle)
                covered += 1
                continue
            known = members.setdefault(shingle % classes, [])
            entries.update(hash((classes, *sorted((x, shingle)))) for x in known)
            covered += bool(known)
            known.append(shingle)
    return entries


def compare(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Component of each set under the links among them, named by its first member.

    A set once reached isn't compared again with others that are, so a group of
    near copies costs about one pass.
    """
    label = np.full(len(sets), -1)
    sizes = np.array([len(s) for s in sets])
    _, flat = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    marked = np.zeros(flat.max() + 1, bool)
    rest, rest_flat = np.arange(len(sets)), flat
    for first in range(len(sets)):
        if label[first] >= 0:
            continue
        label[first], queue = first, [first]
        while queue and len(rest):
            at = queue.pop()
            own = flat[starts[at]:starts[at + 1]]
            marked[own] = True
            common = np.add.reduceat(marked[rest_flat], np.cumsum(sizes[rest]) - sizes[rest], dtype=np.int64)
            marked[own] = False
            linked = (100 * common >= percent * (sizes[at] + sizes[rest] - common)) | (label[rest] >= 0)
            if linked.any():
                found = rest[linked & (label[rest] < 0)]
                label[found] = first
                queue.extend(found.tolist())
                rest_flat, rest = rest_flat[np.repeat(~linked, sizes[rest])], rest[~linked]
    return label


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _summaries(words: int, percent: int):
    """Per document: set size, fingerprint, and the shingles of smallest hash that its prefix can come from."""
    # half more than the prefix needs, and a twentieth for chance
    early = min(_SPAN, _SPAN * (3 * (100 - percent) + 10) // 200)

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, 1)):
            sets = shingle_sets(batch.column(1), words)
            n_early = [int(np.searchsorted(s, np.uint64(early))) for s in sets]
            kept = [s[:max(n, allowed_misses(len(s), percent) + 1 + pair_classes(max(1, len(s))))] for s, n in zip(sets, n_early, strict=True)]
            offsets = np.cumsum([0, *map(len, kept)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(pa.int64()), pa.array([len(s) for s in sets], pa.int64()),
                 _signed(np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64)),
                 _signed(np.array([mix(s).sum(dtype=np.uint64) for s in sets], np.uint64)), pa.array(n_early, pa.int64()),
                 pa.ListArray.from_arrays(pa.array(offsets), _signed(np.concatenate([*kept, np.zeros(0, np.uint64)])))],
                names=["doc_id", "n_shingles", "print_a", "print_b", "n_early", "shingles"])

    return summarise, early


def _full_sets(words: int):
    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, 1)):
            sets = [s.tobytes() for s in shingle_sets(batch.column(1), words)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary()), *batch.columns[2:]],
                                             names=["rep", "shingles", *batch.schema.names[2:]])

    return full


def _common_order(shingle: tuple[int, int, int]) -> tuple[int, int, int]:
    """Rare ones first; late ones, which not all sets have counted, by hash alone."""
    late, sets, value = shingle
    return late, 0 if late else sets, value


def _entries(percent: int):
    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(row["rep"], row["n_shingles"], e) for row in batch.to_pylist()
                     for e in index_entries(row["n_shingles"], row["rare"], sorted(map(tuple, map(dict.values, row["shared"])), key=_common_order), percent)]
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.int64()) for i in range(3)], names=["rep", "n_shingles", "entry"])

    return entries


def candidates(index: DataFrame, early: DataFrame, scratch: Scratch, percent: int) -> DataFrame:
    """Pairs ``a``, ``b`` that connect all sets which can be linked.

    ``index`` has ``rep``, ``n_shingles`` and ``entry``; ``early`` has ``rep`` and
    the shingles of its set below a hash that is the same for all.  Unlike texts
    share an entry by chance, the more often the more texts there are, and would
    soon chain most of them into one group.  So a pair is left out if the sizes
    are too far apart, or one set has more early shingles that the other lacks
    than it may miss in all.
    """
    heads = index.groupBy("entry").agg(F.min("rep").alias("head"), F.count("*").alias("sets")).where("sets > 1")
    met = scratch.save(index.join(heads, "entry"), "met")
    few = met.where(F.col("sets") <= PAIRED)
    one, other = (few.select("entry", F.col("rep").alias(x), F.col("n_shingles").alias(f"n_{x}")) for x in "ab")
    near = 100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")
    pairs = one.join(other, "entry").where((F.col("a") > F.col("b")) & near).select("a", "b", "n_a", "n_b").distinct()
    for x in "ab":
        pairs = pairs.join(early.select(F.col("rep").alias(x), F.col("early").alias(f"early_{x}")), x)
    for x, y in ("ab", "ba"):
        pairs = pairs.where(F.size(F.array_except(f"early_{x}", f"early_{y}")) <= F.floor(F.col(f"n_{x}") * (100 - percent) / 100))
    return pairs.select("a", "b").unionAll(met.where(F.col("sets") > PAIRED).select("rep", "head"))


def near_copies(documents: DataFrame, scratch: Scratch, words: int = 5, percent: int = 80) -> DataFrame:
    """Components of documents linked by the Jaccard similarity of their word shingles.

    Returns one row per input row: ``doc_id``, ``n_shingles`` (size of the set) and
    ``component_id`` (smallest ``doc_id`` reachable by links, itself included).  Two
    documents link when ``100 * common >= percent * united``.  A text with fewer
    than ``words`` words is one shingle; NULL, empty and blank texts have none
    and link with nothing.  Equal sets are compared once.  Repeated rows are
    copies of each other; an empty table gives no rows; extra columns are ignored.
    """
    texts = documents.select("doc_id", "text")
    summarise, early = _summaries(words, percent)
    all_sets = scratch.save(texts.mapInArrow(summarise, "doc_id long, n_shingles long, print_a long, print_b long, n_early long, shingles array<long>"), "sets")
    prints = ["n_shingles", "print_a", "print_b"]
    different = scratch.save(all_sets.where("n_shingles > 0").groupBy(*prints).agg(
        F.min("doc_id").alias("rep"), F.min_by(F.struct("n_early", "shingles"), "doc_id").alias("own")).select("rep", *prints, "own.*"), "different")
    names = scratch.save(all_sets.select("doc_id", *prints), "names")
    scratch.drop("sets")

    single = different.select("rep", F.explode("shingles").alias("s"))
    shared = single.join(single.groupBy("s").agg(F.count("*").alias("sets")).where("sets > 1"), "s")
    late = F.col("s") >= F.lit(early) if early < _SPAN else F.lit(False)
    in_order = F.struct(late.cast("int").alias("late"), "sets", "s")
    by_set = shared.groupBy("rep").agg(F.collect_list(in_order).alias("shared"), F.count_if(~late).alias("shared_early"))
    misses = F.floor(F.col("n_shingles") * (100 - percent) / 100)
    open_sets = (by_set.join(different.select("rep", "n_shingles", "n_early"), "rep").withColumn("rare", F.col("n_early") - F.col("shared_early"))
                 .where(F.col("rare") <= misses).select("rep", "n_shingles", "rare", "shared"))
    index = scratch.save(open_sets.mapInArrow(_entries(percent), "rep long, n_shingles long, entry long"), "index")
    early_shingles = different.select("rep", F.slice("shingles", F.lit(1), F.col("n_early").cast("int")).alias("early"))
    groups = connected(candidates(index, early_shingles, scratch, percent), scratch, "candidates")

    links = _compared(texts, different.select("rep", "n_shingles"), groups, scratch, words, percent)
    components = connected(links, scratch, "links")
    named = different.select("rep", *(F.col(c).alias(f"_{c}") for c in prints)).join(components, F.col("rep") == F.col("node"), "left")
    same = [F.col(c) == F.col(f"_{c}") for c in prints]
    return names.join(named, same, "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "rep", "doc_id").alias("component_id"))


def _compared(texts: DataFrame, sizes: DataFrame, groups: DataFrame, scratch: Scratch, words: int, percent: int) -> DataFrame:
    """Links that connect what is similar within each group of candidates.

    A group with more shingles than a task takes is cut into parts, and each two
    parts are compared in a task of their own.
    """
    members = groups.select(F.col("node").alias("rep"), F.col("component").alias("group")).unionAll(
        groups.select(F.col("component"), F.col("component")).distinct()).join(sizes, "rep")
    parts = members.groupBy("group").agg(F.ceil(F.sum("n_shingles") * 2 / SHINGLES_IN_TASK).alias("parts"))
    members = scratch.save(members.join(parts, "group").withColumn("part", F.pmod(F.xxhash64("rep"), "parts")), "members")
    total, count = members.agg(F.sum(F.col("n_shingles") * F.greatest(F.col("parts") - 1, F.lit(1))), F.count("*")).first()
    tasks = 2 * ((total or 0) // SHINGLES_IN_TASK) + 1
    if count <= SENT_CANDIDATES:
        texts = texts.join(F.broadcast(members.select(F.col("rep").alias("doc_id"))), "doc_id", "left_semi")
    other = F.explode(F.when(F.col("parts") == 1, F.array(F.lit(0).cast("long"))).otherwise(
        F.array_except(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1), F.array("part"))))
    full = (texts.join(members.drop("n_shingles"), F.col("doc_id") == F.col("rep")).select("rep", "text", "group", "parts", "part")
            .mapInArrow(_full_sets(words), "rep long, shingles binary, group long, parts long, part long"))
    dealt = full.withColumn("other", other).select(
        "rep", "shingles", "group", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"))

    def compare_groups(rows: pd.DataFrame) -> pd.DataFrame:
        found: list[pd.DataFrame] = []
        for _, one in rows.drop_duplicates(["rep", "group", "i", "j"]).sort_values("rep").groupby(["group", "i", "j"]):
            ids = one["rep"].to_numpy()
            found.append(pd.DataFrame({"a": ids, "b": ids[compare([np.frombuffer(s, np.uint64) for s in one["shingles"]], percent)]}))
        return pd.concat(found)

    return dealt.withColumn("task", F.pmod(F.xxhash64("group", "i", "j"), F.lit(tasks))).groupBy("task").applyInPandas(
        compare_groups, "a long, b long")


def document_components(spark: SparkSession, root: str) -> DataFrame:
    """Components of all ``documents`` under ``root``: three-word shingles, 90 percent."""
    return near_copies(spark.read.parquet(f"{root}/documents.parquet"), Scratch(spark), words=3, percent=90)
