"""Find all pairs of vectors above a cosine with cover trees.

On the unit sphere a least cosine is a largest distance.  A cover tree has levels of
halving radius: the centres of a level lie apart by at least its radius, and each vector
hangs from a centre within it.  Two trees are walked together from the top; a pair of
centres is left out when their distance less what each covers exceeds the limit.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.llm.components import Forest, connected
from rosterflow.llm.scratch import Scratch
from rosterflow.llm.vectors import comparable, matrix

#: Radii of the levels inside a task; the level above has radius 1.
RADII = (0.5, 0.25, 0.125)
#: Most centres of the top level, drawn from that many vectors.
TOP_CENTRES, TOP_SAMPLE = 512, 4096
#: Vectors of a tree; one task builds it, and it meets each near one in a task.
TREE_SIZE = 8192
#: More than rounding can add to a distance.
SLACK = 1e-6
#: The same in single precision, for squared distances near the limit.
ROUGH = 1e-4
#: Pairs that are expanded at once.
RUN = 1 << 18


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Distances between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * (a @ b.T), 0))


def net(points: np.ndarray, radius: float, run: int = 512) -> np.ndarray:
    """Greedy centres: the first points that no earlier centre has within ``radius``."""
    centres = np.zeros(0, np.int64)
    for start in range(0, len(points), run):
        part = points[start:start + run]
        free = (distances(part, points[centres]) > radius).all(1) if len(centres) else np.ones(len(part), bool)
        own = distances(part, part) <= radius
        for i in np.flatnonzero(free):
            if free[i]:
                free &= ~own[i]
                free[i] = True
                own[:, i] = False
        centres = np.concatenate([centres, start + np.flatnonzero(free)])
    return centres


@dataclass
class Level:
    """Centres of a level, how far each reaches, and its members on the level below (all of them, centre by centre)."""

    centres: np.ndarray
    covers: np.ndarray
    members: np.ndarray
    starts: np.ndarray


def centre_chains(points: np.ndarray, radii: tuple[float, ...] = RADII) -> np.ndarray:
    """The centre that each point hangs from on every level, the widest radius first.

    The last column is the point's own centre, the one before it that centre's, and so on.
    """
    chains, below, at = [], np.arange(len(points)), np.arange(len(points))
    for radius in reversed(radii):
        centres = below[net(points[below], radius)]
        nearest = np.concatenate([(points[below[i:i + 1024]] @ points[centres].T).argmax(1) for i in range(0, len(below), 1024)])
        at = nearest[at]
        chains.append(centres[at])
        below = centres
    return np.stack(chains[::-1], 1)


def cover_tree(points: np.ndarray, chains: np.ndarray) -> list[Level]:
    """Levels from the widest radius down; the members of the last are the points themselves."""
    levels: list[Level] = []
    below, covers = np.arange(len(points)), np.zeros(len(points))
    for own in chains.T[::-1]:
        centres, nearest = np.unique(own[below], return_inverse=True)
        away = np.linalg.norm(points[below] - points[centres[nearest]], axis=1) + covers
        covers = np.zeros(len(centres))
        np.maximum.at(covers, nearest, away)
        order = np.argsort(nearest, kind="stable")
        levels.append(Level(centres, covers, order, np.searchsorted(nearest[order], np.arange(len(centres) + 1))))
        below = centres
    return levels[::-1]


def _expand(pairs: np.ndarray, a: Level, b: Level):
    """All pairs of members below pairs of centres, in runs of bounded length."""
    size_a, size_b = np.diff(a.starts)[pairs[0]], np.diff(b.starts)[pairs[1]]
    ends = np.cumsum(size_a * size_b)
    start = 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + RUN, "right")))
        some = slice(start, stop)
        counts = (size_a * size_b)[some]
        which = np.repeat(np.arange(start, stop), counts)
        at = np.arange(len(which)) - np.repeat(np.cumsum(counts) - counts, counts)
        yield np.stack([a.members[a.starts[pairs[0][which]] + at // size_b[which]], b.members[b.starts[pairs[1][which]] + at % size_b[which]]])
        start = stop


def close_pairs(x: np.ndarray, y: np.ndarray, tree_x: list[Level], tree_y: list[Level], cosine: float):
    """Walk two trees together; yields the pairs of points whose cosine is ``cosine`` or more, in runs."""
    limit = np.sqrt(2 - 2 * cosine) + SLACK
    top_x, top_y = tree_x[0], tree_y[0]
    # single precision finds the first pairs; the slack makes up for it, and all later steps are exact
    first_x, first_y = x[top_x.centres].astype(np.float32), y[top_y.centres].astype(np.float32)
    reach_x, reach_y = (top_x.covers + limit + ROUGH).astype(np.float32), top_y.covers.astype(np.float32)
    for start in range(0, len(top_x.centres), 1024):
        some = slice(start, start + 1024)
        reach = reach_x[some, None] + reach_y
        reach *= reach
        found = np.stack(np.nonzero(2 - 2 * (first_x[some] @ first_y.T) <= reach))
        found[0] += start
        stack = [(0, found)]
        while stack:
            depth, pairs = stack.pop()
            for below in _expand(pairs, tree_x[depth], tree_y[depth]):
                if depth + 1 == len(tree_x):
                    yield below[:, np.einsum("ij,ij->i", x[below[0]], y[below[1]]) >= cosine]
                    continue
                a, b = tree_x[depth + 1], tree_y[depth + 1]
                apart = np.sqrt(np.maximum(2 - 2 * np.einsum("ij,ij->i", x[a.centres[below[0]]], y[b.centres[below[1]]]), 0))
                stack.append((depth + 1, below[:, apart <= limit + a.covers[below[0]] + b.covers[below[1]]]))


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _compare(cosine: float):
    """Links between the two trees of a task (or within one): counts per vector and what they connect."""
    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["side", "rep"], ignore_index=True)
        vectors, copies = _unit(matrix(rows["embedding"])), rows["copies"].to_numpy()
        border, alone = int((rows["side"] == 0).sum()), key[1] == key[2]
        if not alone and border in (0, len(rows)):  # the other tree has no vectors of this length
            return pd.DataFrame({"rep": rows["rep"], "links": 0, "head": rows["rep"]})
        x, y, shift = vectors[:border], vectors[border:] if not alone else vectors, 0 if alone else border
        links, forest = np.zeros(len(rows), np.int64), Forest(len(rows))
        chains = np.stack(rows["chain"].to_numpy())
        tree = cover_tree(x, chains[:border])
        for a, b in close_pairs(x, y, tree, tree if alone else cover_tree(y, chains[border:]), cosine):
            if alone:
                a, b = a[a != b], b[a != b]
            b = b + shift
            links += np.bincount(a, copies[b], len(rows)).astype(np.int64)
            if not alone:
                links += np.bincount(b, copies[a], len(rows)).astype(np.int64)
            forest.add(a, b)
        ids = rows["rep"].to_numpy()
        return pd.DataFrame({"rep": ids, "links": links, "head": ids[forest.label]})

    return compare


def _build(rows: pd.DataFrame) -> pd.DataFrame:
    """Hang the vectors of one tree; centres are named by their place in the order of ``rep``."""
    rows = rows.sort_values("rep", ignore_index=True)
    return rows.assign(chain=list(centre_chains(_unit(matrix(rows["embedding"])))))


def _top_level(different: DataFrame, count: int) -> np.ndarray:
    """Centres of the top level: a net of radius 1 over a bounded sample."""
    sample = different.orderBy(F.xxhash64("rep"), "rep").limit(TOP_SAMPLE).select("embedding").toPandas()["embedding"]
    lengths = sample.map(len)
    points = _unit(matrix(sample[lengths == lengths.mode()[0]])) if len(sample) else np.zeros((1, 1))
    return points[net(points, 1.0)[:max(1, min(TOP_CENTRES, count // TREE_SIZE))]]


def vector_copies(embeddings: DataFrame, scratch: Scratch, cosine: float = 0.95) -> DataFrame:
    """Links between vectors with a cosine of ``cosine`` or more, and what they connect.

    Returns one row per input row: ``vec_id``, ``n_links`` (other vectors linked
    directly), ``component_id`` (smallest ``vec_id`` reachable by links, itself
    included) and ``kept`` (whether it is that one).  Vectors that are NULL, zero
    or hold NULL or non-finite components link with nothing, nor do vectors of
    different length.  Equal vectors are compared once and count as links of each
    other.  An empty table gives no rows; extra columns are ignored.
    """
    given = embeddings.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    fit = given.where(comparable("embedding"))
    different = scratch.save(fit.groupBy("embedding").agg(F.min("vec_id").alias("rep"), F.count("*").alias("copies")), "different")
    centres = _top_level(different, different.count())

    @F.pandas_udf("struct<node int, away double>")
    def nearest(vectors: pd.Series) -> pd.DataFrame:
        node, away = np.zeros(len(vectors), np.int32), np.full(len(vectors), 2.0)
        alike = (vectors.map(len) == centres.shape[1]).to_numpy()
        if alike.any():
            d = distances(_unit(matrix(vectors[alike])), centres)
            node[alike], away[alike] = d.argmin(1), d.min(1)
        return pd.DataFrame({"node": node, "away": away})

    placed = scratch.save(different.withColumn("at", nearest("embedding")).select("rep", "embedding", "copies", "at.*", F.size("embedding").alias("length")), "placed")
    nodes = placed.groupBy("node").agg(F.max("away").alias("covers"), F.ceil(F.count("*") / TREE_SIZE).alias("parts")).toPandas()
    reach = nodes["covers"].to_numpy()
    apart = distances(centres[nodes["node"]], centres[nodes["node"]]) - reach[:, None] - reach
    i, j = np.nonzero(apart <= np.sqrt(2 - 2 * cosine) + SLACK)
    numbers, parts = nodes["node"].to_numpy(), nodes["parts"].to_numpy()
    near = scratch.spark.createDataFrame(pd.DataFrame({"node": numbers[i], "parts": parts[i], "other": numbers[j], "other_parts": parts[j]}),
                                         "node int, parts long, other int, other_parts long")
    # a tree is a part of a node
    layout = near.select("node", "parts").distinct()
    dealt = placed.drop("away").join(F.broadcast(layout), "node").withColumn("part", F.pmod(F.xxhash64("rep"), "parts")).drop("parts")
    trees = scratch.save(dealt.groupBy("length", "node", "part").applyInPandas(_build, dealt.schema.simpleString()[7:-1] + ",chain:array<int>"), "trees")
    met = (trees.join(F.broadcast(near.drop("parts")), "node").withColumn("here", F.struct("node", "part"))
           .withColumn("other_part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("other_parts") - 1)))
           .withColumn("there", F.struct(F.col("other").alias("node"), F.col("other_part").alias("part")))
           .select("rep", "embedding", "copies", "length", "chain", F.least("here", "there").alias("a"), F.greatest("here", "there").alias("b"),
                   (F.col("here") > F.col("there")).cast("int").alias("side")))
    found = scratch.save(met.groupBy("length", "a", "b").applyInPandas(_compare(cosine), "rep long, links long, head long"), "found")
    components = connected(found.select(F.col("rep").alias("a"), F.col("head").alias("b")), scratch, "links")
    result = (different.join(found.groupBy("rep").agg(F.sum("links").alias("links")), "rep")
              .join(components, F.col("rep") == F.col("node"), "left")
              .select(F.col("embedding").alias("_vector"), (F.col("links") + F.col("copies") - 1).alias("links"), F.coalesce("component", "rep").alias("component")))
    own = F.when(comparable("embedding"), F.col("embedding"))
    return (given.select("vec_id", own.alias("embedding")).join(result, F.col("embedding") == F.col("_vector"), "left")
            .select("vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def embedding_copies(spark: SparkSession, root: str) -> DataFrame:
    """Links of all ``embeddings`` under ``root`` at a cosine of 0.95."""
    return vector_copies(spark.read.parquet(f"{root}/embeddings.parquet"), Scratch(spark))
