"""Exact search for the vectors of greatest inner product, with metric trees searched best first.

A tree keeps its vectors in pages. Each page has a routing vector, a covering radius, and every member's distance to
the routing vector. By the triangle inequality these bound what a page, or a member, can offer a query before any
distance to it is computed. A query visits pages in the order of their bounds, and stops when none can still improve
its result. Inner products become distances by one further dimension that gives all stored vectors equal length.

Vectors are dealt into shards of bounded size, each with a tree of its own. Every query goes through every shard, and
only its best of each shard come together again.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.common import store

#: Vectors of a shard, about.
SHARD_VECTORS = 10_000
#: Members of a page, about, and pages under one inner node.
PAGE = 1024
FAN_OUT = 16
#: Allowance for rounding, as a share of the squared distance.
SLACK = 1e-9
#: Whole numbers below this are exact in single precision.
EXACT_SINGLE = 1 << 24


class Node:
    """A ball of vectors: an inner node with smaller balls, or a page with members."""

    __slots__ = ("center", "radius", "to_parent", "children", "vectors", "ids", "to_center")

    def __init__(self, center: np.ndarray):
        self.center, self.radius, self.to_parent = center, 0.0, 0.0
        self.children, self.vectors, self.ids, self.to_center = [], None, None, None


class MetricTree:
    """Over the rows of an integer matrix, with their ids."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray, seed: int = 0):
        norms = np.einsum("ij,ij->i", vectors, vectors)
        self.reach = int(norms.max(initial=0))
        self.points = np.column_stack((vectors, np.sqrt(self.reach - norms)))
        # No sum within an inner product exceeds the greater squared length, so single precision is exact below 2^24.
        self.vectors, self.ids = vectors.astype(np.float32 if self.reach < EXACT_SINGLE else np.float64), ids
        self.random = np.random.default_rng(seed)
        self.root = self._ball(np.arange(len(ids)), self.points.mean(axis=0))

    def _ball(self, members: np.ndarray, center: np.ndarray) -> Node:
        node = Node(center)
        away = np.sqrt(((self.points[members] - center) ** 2).sum(axis=1))
        node.radius = float(away.max(initial=0.0))
        if len(members) > PAGE and node.radius > 0:
            pivots = self.points[self.random.choice(members, min(FAN_OUT, len(members) // PAGE + 1), replace=False)]
            own = self.points[members]
            nearest = (np.einsum("ij,ij->i", pivots, pivots) - 2 * own @ pivots.T).argmin(axis=1)
            groups = [members[nearest == k] for k in range(len(pivots))]
            groups = [g for g in groups if len(g)]
            if len(groups) > 1:
                for group in groups:
                    child = self._ball(group, self.points[group].mean(axis=0))
                    child.to_parent = float(np.sqrt(((child.center - center) ** 2).sum()))
                    node.children.append(child)
                return node
        order = np.argsort(away, kind="stable")
        # Each page has its own copy, so that a search reads it in one stretch.
        node.vectors, node.ids, node.to_center = self.vectors[members[order]], self.ids[members[order]], away[order]
        return node

    def search(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of the ``k`` best by inner product, ties to the smaller id."""
        point = np.append(query, 0.0)
        length = float(query @ query) + self.reach  # squared distance = length - 2 * inner product
        if query @ query < EXACT_SINGLE:
            query = query.astype(self.vectors.dtype)
        scores, ids = np.zeros(0, self.vectors.dtype), np.zeros(0, np.int64)
        least, limit = -np.inf, np.inf  # the score that a vector must reach, and the distance that it must not exceed
        distance = lambda node: float(np.sqrt(((node.center - point) ** 2).sum()))
        start = distance(self.root)
        queue = [(max(0.0, start - self.root.radius), 0, start, self.root)]
        count = 1
        while queue:
            bound, _, away, node = heapq.heappop(queue)
            if bound > limit:
                break
            if node.vectors is None:
                for child in node.children:
                    if abs(away - child.to_parent) - child.radius > limit:
                        continue  # too far by the stored distances alone
                    to_child = distance(child)
                    if to_child - child.radius <= limit:
                        heapq.heappush(queue, (max(0.0, to_child - child.radius), count, to_child, child))
                        count += 1
                continue
            first = np.searchsorted(node.to_center, away - limit, "left")
            last = np.searchsorted(node.to_center, away + limit, "right")
            found = node.vectors[first:last] @ query
            good = np.flatnonzero(found >= least)
            if not len(good):
                continue
            scores, ids = np.append(scores, found[good]), np.append(ids, node.ids[first:last][good])
            if len(scores) >= k:
                best = np.lexsort((ids, -scores))[:k]
                scores, ids = scores[best], ids[best]
                least = float(scores[-1])
                limit = float(np.sqrt(max(0.0, length - 2 * least) + SLACK * (length + 1)))
        return scores, ids


def whole_vectors(table: DataFrame, scale: int) -> DataFrame:
    """``vec_id`` and ``vector``: each component x as floor(scale * x). Vectors that are null or hold a component that
    is null or not finite are left out."""
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(F.lit(float(scale)) * x.cast("double")).cast("double"))
    return table.where(F.col("embedding").isNotNull() & F.coalesce(usable, F.lit(False))).select("vec_id", whole.alias("vector"))


def nearest_vectors(table: DataFrame, every: int = 20, k: int = 20, scale: int = 64) -> DataFrame:
    """The ``k`` vectors of greatest inner product for each row whose ``vec_id`` is divisible by ``every``.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (of components as floor(``scale`` * x)); fewer than
    ``k`` rows if there are no more vectors. Ties go to the smaller ``vec_id``. Rows that share a query's id are
    left out of its result. Of equal rows one counts; rows of one id with different vectors
    share that query's places. Rows without an id take no part, and vectors are compared with those of their length.
    """
    vectors = store(whole_vectors(table.where("vec_id is not null"), scale).distinct())
    shards = max(1, vectors.count() // SHARD_VECTORS)
    vectors = vectors.withColumn("size", F.size("vector"))
    stored = vectors.select(F.pmod(F.xxhash64("vec_id"), F.lit(shards)).alias("shard"), "size", "vec_id", "vector")
    queries = vectors.where(F.col("vec_id") % every == 0).select(
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))).alias("shard"), "size", "vec_id", "vector"
    )

    def search(key: tuple, own: pa.Table, asked: pa.Table) -> pa.Table:
        matrix = lambda t: t["vector"].combine_chunks().flatten().to_numpy().reshape(len(t), -1)
        out = []
        if len(own) and len(asked):
            tree = MetricTree(matrix(own), own["vec_id"].to_numpy())
            for query_id, query in zip(asked["vec_id"].to_numpy().tolist(), matrix(asked)):
                # Rows of the query's own id may take places, so as many more are asked for.
                same = int((tree.ids == query_id).sum())
                scores, ids = tree.search(query, k + same)
                other = ids != query_id
                out += [(query_id, i, s) for i, s in zip(ids[other].tolist(), scores[other].tolist())]
        columns = list(zip(*out)) or [(), (), ()]
        return pa.table({name: pa.array([int(v) for v in c], pa.int64()) for name, c in zip(("query_id", "vec_id", "score"), columns)})

    found = stored.groupBy("shard", "size").cogroup(queries.groupBy("shard", "size")).applyInArrow(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches of every twentieth vector in the embeddings of ``folder``."""
    return nearest_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
