"""Approximate nearest neighbours with a hierarchical k-means tree.

The tree is fitted on a bounded sample; every vector is then filed under a leaf.  A query
visits leaves best bin first: a queue holds the nodes seen so far by the distance of their
centres.  How many leaves are visited is calibrated on the sample, so that the wanted share
of true neighbours is met.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterflow.llm.scratch import Scratch
from rosterflow.llm.vectors import comparable, matrix

#: Most vectors that the tree is fitted on, children of a node, and sample vectors that a leaf may have.
SAMPLE, BRANCHES, LEAF = 16384, 8, 64
#: Share of true neighbours that the calibration asks for, and the queries it tries.
RECALL, TRIALS = 0.98, 256
#: Vectors, and queries, that one task compares.
BLOCK = 8192
FOUND = "query_id long, vec_id long, score double"


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances, up to rounding."""
    return np.maximum((a ** 2).sum(1)[:, None] + (b ** 2).sum(1) - 2 * a @ b.T, 0)


def _means(points: np.ndarray, k: int, random: np.random.Generator, turns: int = 8) -> np.ndarray:
    centres = points[random.choice(len(points), k, replace=False)]
    for _ in range(turns):
        own = _squares(points, centres).argmin(1)
        centres = np.stack([points[own == i].mean(0) if (own == i).any() else centres[i] for i in range(k)])
    return centres


@dataclass
class MeansTree:
    """Nodes with their centres and children; ``leaves`` numbers those without."""

    centres: np.ndarray
    children: list[list[int]]

    @classmethod
    def fit(cls, points: np.ndarray, seed: int = 3) -> MeansTree:
        random, centres, children, open_ = np.random.default_rng(seed), [points.mean(0)], [[]], [(0, points)]
        while open_:
            node, own = open_.pop()
            if len(own) <= LEAF or (own == own[0]).all():
                continue
            means = _means(own, BRANCHES, random)
            nearest = _squares(own, means).argmin(1)
            if len(used := np.unique(nearest)) < 2:
                continue
            for i in used:
                children[node].append(len(centres))
                open_.append((len(centres), own[nearest == i]))
                centres.append(means[i])
                children.append([])
        return cls(np.array(centres), children)

    def leaf(self, points: np.ndarray) -> np.ndarray:
        """The leaf of each point: down the nearest centres."""
        found, open_ = np.zeros(len(points), np.int32), [(0, np.arange(len(points)))]
        while open_:
            node, rows = open_.pop()
            if not (below := self.children[node]):
                found[rows] = node
                continue
            nearest = _squares(points[rows], self.centres[below]).argmin(1)
            open_ += [(child, rows[nearest == i]) for i, child in enumerate(below) if (nearest == i).any()]
        return found

    def visit(self, query: np.ndarray):
        """All leaves, best bin first."""
        away = ((self.centres - query) ** 2).sum(1)
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if not self.children[node]:
                yield node
            for child in self.children[node]:
                heapq.heappush(queue, (away[child], child))


def calibrate(tree: MeansTree, points: np.ndarray, k: int, recall: float = RECALL) -> int:
    """Leaves to visit so that ``recall`` of the true neighbours of sample points lie in them."""
    tried, leaf = points[:TRIALS], tree.leaf(points)
    away = _squares(tried, points)
    away[np.arange(len(tried)), np.arange(len(tried))] = np.inf
    places = []
    for query, row in zip(tried, away, strict=True):
        place = {node: i for i, node in enumerate(tree.visit(query))}
        places += [place[leaf[i]] for i in np.argsort(row)[:min(k, len(points) - 1)]]
    return int(np.ceil(np.quantile(places, recall))) + 1 if places else 1


def _search(k: int):
    """Nearest of a block's vectors for each query, among the leaves that the query visits."""
    def search(vectors: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found: list[tuple[int, int, float]] = []
        if len(vectors) and len(queries):
            x, leaves, ids = matrix(vectors["embedding"]), vectors["leaf"].to_numpy(), vectors["vec_id"].to_numpy()
            norms = (x ** 2).sum(1)
            for start in range(0, len(queries), 256):
                some = queries.iloc[start:start + 256]
                q = matrix(some["embedding"])
                for own, query_id, visited, near in zip(q, some["vec_id"], some["leaves"], _squares(q, x), strict=True):
                    open_ = np.flatnonzero(np.isin(leaves, visited) & (ids != query_id))
                    near = near[open_]
                    if len(open_) > k:  # whatever rounding can have moved past the k-th stays in
                        open_ = open_[near <= np.partition(near, k - 1)[k - 1] + 1e-12 * (norms.max() + own @ own)]
                    exact = np.sqrt(((x[open_] - own) ** 2).sum(1))
                    found += [(query_id, ids[open_[i]], exact[i]) for i in np.lexsort((ids[open_], exact))[:k]]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    return search


def nearest_neighbours(embeddings: DataFrame, queries: DataFrame, scratch: Scratch, k: int = 10, recall: float = RECALL) -> DataFrame:
    """The ``k`` nearest vectors found for each query, by Euclidean distance.

    Both tables have ``vec_id`` and ``embedding``; a query's own ``vec_id`` is no
    neighbour of it.  Returns ``query_id``, ``rank`` (from 1; ties by ``vec_id``),
    ``vec_id`` and ``score`` (the distance).  Vectors that are NULL, zero or hold
    NULL or non-finite components take no part, nor do those of another length
    than most.  Rows that repeat a vector are neighbours each; empty tables give
    no rows; extra columns are ignored.
    """
    def fit_rows(table: DataFrame) -> DataFrame:
        return table.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(comparable("embedding"))

    drawn = fit_rows(embeddings).orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("embedding").toPandas()["embedding"]
    length = int(drawn.map(len).mode()[0]) if len(drawn) else 1
    points = matrix(drawn[drawn.map(len) == length]) if len(drawn) else np.zeros((1, 1))
    tree = MeansTree.fit(points)
    visits = calibrate(tree, points, k, recall)

    @F.pandas_udf("int")
    def leaf(vectors: pd.Series) -> pd.Series:
        return pd.Series(tree.leaf(matrix(vectors)))

    alike = F.size("embedding") == length
    filed = scratch.save(fit_rows(embeddings).where(alike).withColumn("leaf", leaf("embedding")), "filed")
    sizes = filed.groupBy("leaf").agg(F.count("*").alias("rows")).toPandas().sort_values("leaf")
    # neighbouring small leaves share a cell; a cell with many vectors is cut into parts
    sizes["cell"] = (sizes["rows"].cumsum() - sizes["rows"]) // BLOCK
    sizes["parts"] = -(-sizes.groupby("cell")["rows"].transform("sum") // BLOCK)
    rows_of, cell_of = (dict(zip(sizes["leaf"], sizes[c], strict=True)) for c in ("rows", "cell"))

    @F.pandas_udf("array<struct<cell long, leaves array<int>>>")
    def cells(vectors: pd.Series) -> pd.Series:
        plans = []
        for query in matrix(vectors):
            by_cell: dict[int, list[int]] = {}
            seen = 0
            for number, node in enumerate(tree.visit(query)):
                if number >= visits and seen > k:
                    break
                if node in rows_of:
                    seen += rows_of[node]
                    by_cell.setdefault(int(cell_of[node]), []).append(node)
            plans.append([{"cell": c, "leaves": nodes} for c, nodes in by_cell.items()])
        return pd.Series(plans)

    asked = fit_rows(queries).where(alike)
    query_blocks = max(1, -(-asked.count() // BLOCK))
    layout = scratch.spark.createDataFrame(sizes[["leaf", "cell", "parts"]], "leaf int, cell long, parts long")
    numbers = F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1)))
    vectors = (filed.join(F.broadcast(layout), "leaf").withColumn("part", F.pmod(F.xxhash64("vec_id"), "parts")).drop("parts")
               .withColumn("queries", numbers))
    planned = (asked.select("vec_id", "embedding", F.explode(cells("embedding")).alias("plan")).select("vec_id", "embedding", "plan.*")
               .join(F.broadcast(layout.select("cell", "parts").distinct()), "cell")
               .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
               .withColumn("queries", F.pmod(F.xxhash64("vec_id"), F.lit(query_blocks)).cast("int")))
    keys = ["cell", "part", "queries"]
    found = vectors.groupBy(*keys).cogroup(planned.groupBy(*keys)).applyInPandas(_search(k), FOUND)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """Ten neighbours among all ``embeddings`` under ``root`` for those whose id is divisible by 100."""
    embeddings = spark.read.parquet(f"{root}/embeddings.parquet")
    return nearest_neighbours(embeddings, embeddings.where("vec_id % 100 = 0"), Scratch(spark))
