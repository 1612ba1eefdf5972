"""Exact best matches by inner product, with trees over a metric."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors and queries that one task holds, and vectors of a tree's leaf page.
BLOCK, QUERIES, PAGE = 8192, 4096, 256

#: Children of an inner node.
FANOUT = 16

#: Score and id of a match that is still missing.
NO_SCORE, NO_ID = -np.iinfo(np.int64).max, np.iinfo(np.int64).max


def _distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """From each point to each centre."""
    squares = (points ** 2).sum(axis=1)[:, None] + (centres ** 2).sum(axis=1) - 2 * points @ centres.T
    return np.sqrt(np.maximum(squares, 0.0))


@dataclass
class Node:
    centre: np.ndarray
    radius: float
    rows: np.ndarray
    children: list[Node] = field(default_factory=list)


class Matches:
    """The ``k`` best scores and ids found so far for each query, best first; equal scores go to the smaller id."""

    def __init__(self, own_ids: np.ndarray, k: int):
        self.own_ids = own_ids
        self.scores, self.ids = np.full((len(own_ids), k), NO_SCORE), np.full((len(own_ids), k), NO_ID)

    def add(self, asking: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Take in the ``scores`` of the queries ``asking`` (rows) with the vectors ``ids`` (columns)."""
        k = self.scores.shape[1]
        last = self.scores[asking, -1:]
        better = (scores > last) | ((scores == last) & (ids < self.ids[asking, -1:]))
        better &= ids != self.own_ids[asking, None]
        some = better.any(axis=1)
        asking, scores, better = asking[some], scores[some], better[some]
        if not len(asking):
            return
        if len(ids) > k:
            better &= scores >= np.partition(np.where(better, scores, NO_SCORE), -k, axis=1)[:, -k, None]
        query, column = np.nonzero(better)
        query = np.concatenate((np.repeat(np.arange(len(asking)), k), query))
        score = np.concatenate((self.scores[asking].ravel(), scores[better].astype(np.int64)))
        found = np.concatenate((self.ids[asking].ravel(), ids[column]))
        order = np.lexsort((found, -score, query))
        query = query[order]
        best = order[np.arange(len(query)) - np.searchsorted(query, query) < k]
        self.scores[asking], self.ids[asking] = score[best].reshape(-1, k), found[best].reshape(-1, k)


class MetricTree:
    """An M-tree over integer vectors, searched for the largest inner products.

    One more coordinate gives all vectors the same length, so that the largest
    inner product is the smallest distance to a query. Every node stores its
    covering radius. Many queries go down the tree together, so that each page is
    compared with all queries that need it at once.
    """

    def __init__(self, vectors: np.ndarray, ids: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.vectors, self.ids = vectors[order].astype(np.int64), ids[order]
        squares = (self.vectors ** 2).sum(axis=1)
        self.longest = int(squares.max())
        self.points = np.column_stack((self.vectors.astype(np.float64), np.sqrt(self.longest - squares)))
        self.root = self._node(np.arange(len(ids)), self.points[0])

    def _node(self, rows: np.ndarray, centre: np.ndarray) -> Node:
        node = Node(centre, float(np.linalg.norm(self.points[rows] - centre, axis=1).max()), rows)
        if len(rows) > PAGE and node.radius > 0:
            centres = self.points[rows[np.linspace(0, len(rows) - 1, FANOUT).astype(int)]]
            nearest = _distances(self.points[rows], centres).argmin(axis=1)
            groups = np.unique(nearest)
            if len(groups) > 1:
                node.children = [self._node(rows[nearest == g], centres[g]) for g in groups]
        return node

    def search(self, queries: np.ndarray, own_ids: np.ndarray, k: int) -> Matches:
        """The ``k`` largest scores of each query, without the vectors that have its own id."""
        queries = queries.astype(np.int64)
        squares = (queries ** 2).sum(axis=1)
        points = np.column_stack((queries.astype(np.float64), np.zeros(len(queries))))
        # doubles hold all sums of products below 2 ** 53 exactly, and are multiplied much faster
        exact = np.float64 if float(self.longest) * float(squares.max(initial=0)) < 2.0 ** 106 else np.int64
        vectors, queries = self.vectors.astype(exact), queries.astype(exact)
        most, matches = squares.astype(np.float64) + self.longest, Matches(own_ids, k)

        def visit(node: Node, asking: np.ndarray, distances: np.ndarray) -> None:
            # a distance of d means a score of (most - d * d) / 2; a little more covers rounding
            last = matches.scores[asking, -1]
            reach = np.sqrt(np.maximum(0.0, most[asking] * (1 + 1e-8) - 2.0 * last + 1.0))
            asking = asking[distances - node.radius <= reach]
            if not len(asking):
                return
            if node.children:
                distances = _distances(points[asking], np.stack([c.centre for c in node.children]))
                nearest = distances.argmin(axis=1)
                for first in (True, False):  # what the nearest child holds spares most queries the others
                    for i, child in enumerate(node.children):
                        turn = (nearest == i) == first
                        visit(child, asking[turn], distances[turn, i])
                return
            for at in range(0, len(node.rows), PAGE):
                rows = node.rows[at:at + PAGE]
                matches.add(asking, queries[asking] @ vectors[rows].T, self.ids[rows])

        visit(self.root, np.arange(len(queries)), _distances(points, self.root.centre[None])[:, 0])
        return matches


def _matrix(vectors: pd.Series, size: int) -> np.ndarray:
    """The vectors as rows, filled up with zeros."""
    filled = np.zeros((len(vectors), size), np.int64)
    if len(vectors):
        filled[np.arange(size) < vectors.map(len).to_numpy()[:, None]] = np.concatenate(vectors.to_numpy())
    return filled


def _found(group: pd.DataFrame, k: int) -> pd.DataFrame:
    rows, queries = group[~group["asks"]], group[group["asks"]]
    out = {"query_id": [], "id": [], "score": []}
    if len(rows) and len(queries):
        size = max(group["vector"].map(len))
        tree = MetricTree(_matrix(rows["vector"], size), rows["id"].to_numpy())
        own = queries["id"].to_numpy()
        matches = tree.search(_matrix(queries["vector"], size), own, k)
        found = matches.scores > NO_SCORE
        out = {"query_id": np.repeat(own, found.sum(axis=1)), "id": matches.ids[found], "score": matches.scores[found]}
    return pd.DataFrame(out).astype("int64")


def best_matches(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """For each query, the ``k`` other rows with the largest inner product.

    Both tables have ``id`` (long) and ``vector`` (array of integers); a shorter
    vector counts as filled up with zeros. Returns ``query_id``, ``rank`` from 1,
    ``id`` and ``score``; equal scores go to the smaller id. Rows with a null id
    or vector take no part; a query never finds its own id, and fewer than ``k``
    other rows are all returned. No rows or no queries give no rows.

    Rows and queries are dealt by hash into blocks of bounded size. Each pair of
    blocks is one task, which builds a tree over its rows and takes all its queries
    through it together; the best of all blocks are then ranked.
    """
    vectors, queries = (t.where("id is not null and vector is not null").select("id", "vector") for t in (vectors, queries))
    blocks = lambda table, size: max(1, -(-table.count() // size))
    n, m = blocks(vectors, BLOCK), blocks(queries, QUERIES)
    deal = lambda parts: F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    dealt = vectors.select("id", "vector", F.lit(False).alias("asks"), deal(n).alias("block"), every(m).alias("part")).union(
        queries.select("id", "vector", F.lit(True).alias("asks"), every(n).alias("block"), deal(m).alias("part")))
    found = dealt.groupBy("block", "part").applyInPandas(lambda g: _found(g, k), "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "id", "score")
