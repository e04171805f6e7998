"""Exact largest inner products by best-first search in trees of metric nodes.

With one more coordinate that brings every vector to the same length, a larger
inner product with a query means a smaller distance, so metric bounds apply.  A
tree holds a bounded block of vectors in pages around a centre, and pages around
routers.  Every node knows its covering radius and its distance from its parent.
The triangle inequality on these stored distances shows which nodes and vectors
cannot be among the best, without computing their own distances.

Spark deals vectors and queries into blocks, searches every block of queries in
every tree, and merges the best of each; no task holds more than one block of each.
"""

from __future__ import annotations

import heapq
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telemetra.session import saved, ship_package

#: Vectors in a tree, queries that are searched together, vectors in a page.
TREE, QUERIES, PAGE = 4096, 512, 64


class Node(NamedTuple):
    """A centre with its covering radius, and what lies in it by distance from the centre."""

    centre: int
    radius: float
    inside: np.ndarray
    distances: np.ndarray


class MetricTree:
    """Vectors (whole numbers as doubles) in pages under routers."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        squares = (vectors ** 2).sum(axis=1)
        self.longest = squares.max(initial=0.0)
        self.lifted = np.column_stack([vectors, np.sqrt(self.longest - squares)])
        self.slack = 1e-6 * (1 + np.sqrt(self.longest))
        everything = np.arange(len(ids))
        self.pages = self._nodes(everything, np.zeros(len(ids)), -(-len(ids) // PAGE))
        centres = np.array([p.centre for p in self.pages], int)
        radii = np.array([p.radius for p in self.pages])
        self.routers = self._nodes(centres, radii, round(len(centres) ** 0.5))

    def _distances(self, at: np.ndarray, to: np.ndarray) -> np.ndarray:
        return np.sqrt(((self.lifted[at] - to) ** 2).sum(axis=1))

    def _nodes(self, at: np.ndarray, radii: np.ndarray, count: int) -> list[Node]:
        """Group places around evenly picked centres; ``inside`` are positions in ``at``."""
        centres = at[np.linspace(0, len(at) - 1, count).astype(int)] if len(at) else at
        if not len(centres):
            return []
        near = self.lifted[at] @ self.lifted[centres].T - (self.lifted[centres] ** 2).sum(axis=1) / 2
        home, out = near.argmax(axis=1), []
        for i, centre in enumerate(centres):
            inside = np.flatnonzero(home == i)
            if len(inside):
                distances = self._distances(at[inside], self.lifted[centre])
                out.append(Node(int(centre), float((distances + radii[inside]).max()), inside, distances))
        return out

    def best(self, own_id: int, query: np.ndarray, k: int) -> list[tuple[int, int]]:
        """The ``k`` largest ``(score, -id)``, largest first, without the query's own id."""
        found: list[tuple[int, int]] = []
        to, square = np.append(query, 0.0), (query ** 2).sum() + self.longest
        limit = np.inf
        away = self._distances(np.array([r.centre for r in self.routers], int), to)
        queue = [(d - r.radius, 0, i, d) for i, (r, d) in enumerate(zip(self.routers, away))]
        heapq.heapify(queue)
        while queue and queue[0][0] <= limit:
            _, is_page, i, distance = heapq.heappop(queue)
            if not is_page:
                router = self.routers[i]
                radii = np.array([self.pages[p].radius for p in router.inside])
                near = router.inside[np.abs(distance - router.distances) - radii <= limit]
                away = self._distances(np.array([self.pages[p].centre for p in near], int), to)
                for p, d in zip(near.tolist(), away.tolist()):
                    heapq.heappush(queue, (d - self.pages[p].radius, 1, p, d))
                continue
            page = self.pages[i]
            near = page.inside[np.abs(distance - page.distances) <= limit]
            near = near[self.ids[near] != own_id]
            scores = self.vectors[near] @ query
            found = heapq.nlargest(k, found + list(zip(scores.astype(np.int64).tolist(), (-self.ids[near]).tolist())))
            if len(found) == k:
                limit = np.sqrt(max(0.0, square - 2 * found[-1][0])) + self.slack
        return found


def _unpacked(rows: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    rows = rows.combine_chunks() if isinstance(rows, pa.ChunkedArray) else rows
    rows = rows.flatten()
    return rows.field("id").to_numpy(), rows.field("vector").flatten().to_numpy().reshape(len(rows), -1)


def _search(k: int):
    def run(block: pa.Table) -> pa.Table:
        ids, vectors = _unpacked(block["vectors"])
        tree = MetricTree(ids, vectors)
        out = [(own, -negative, score) for own, query in zip(*_unpacked(block["queries"]))
               for score, negative in tree.best(own, query, k)]
        columns = list(zip(*out)) or [(), (), ()]
        return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(("query_id", "vec_id", "score"), columns)})
    return run


def whole_vectors(table: DataFrame, scale: int = 256) -> DataFrame:
    """``id, vector`` with every component as ``floor(scale * x)``, a double.

    Takes ``vec_id, embedding``.  Rows without an id, and vectors that are null, empty, or hold null,
    infinite or undefined components, are left out; repeated rows count once.
    """
    parts = F.transform("embedding", lambda x: x.cast("double"))
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return (table.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & usable)
            .select(F.col("vec_id").cast("long").alias("id"), F.transform(parts, lambda x: F.floor(x * scale)
                                                                          .cast("double")).alias("vector"))
            .dropDuplicates())


def largest_products(queries: DataFrame, vectors: DataFrame, k: int = 5) -> DataFrame:
    """For every query the ``k`` vectors with the largest inner product, ties to the smaller id.

    Both tables have ``id`` and ``vector``: whole numbers as doubles, equally many in
    every row, with inner products below 2**53.  A vector is never found for its own id.  Returns ``query_id,
    rank`` (from 1), ``vec_id, score``; fewer than ``k`` rows where there are fewer vectors.
    """
    ship_package(queries.sparkSession)
    vectors, queries = saved(vectors), saved(queries)
    trees, blocks = (max(1, -(-table.count() // size)) for table, size in ((vectors, TREE), (queries, QUERIES)))

    def packed(table: DataFrame, count: int, name: str) -> DataFrame:
        return (table.groupBy(F.pmod(F.xxhash64("id"), F.lit(count)).alias(name[0]))
                .agg(F.sort_array(F.collect_list(F.struct("id", "vector"))).alias(name)))

    pairs = (packed(vectors, trees, "vectors").withColumn("q", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
             .withColumn("q", F.col("q").cast("long")).join(packed(queries, blocks, "queries"), "q"))
    found = pairs.groupBy("q", "v").applyInArrow(_search(k), "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
