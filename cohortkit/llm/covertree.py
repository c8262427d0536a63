"""Exact largest inner products by a dual-tree search over cover trees.

Queries and candidates are each held in a tree whose nodes cover their points
within a radius.  For a query node and a candidate node, the centres' product
plus what both radii can add bounds every product between them; the pair is
dropped when that bound is below the worst k-th score of the node's queries.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.common import stored
from cohortkit.llm.vectors import best_rows, clean_vectors, copies_as_one, search_blocks

LEAF = 256
_FANOUT = 16


class Node:
    """One of its points as centre, the radius that covers all points below
    it, and either children or the points themselves."""

    __slots__ = ("centre", "norm", "radius", "children", "rows", "worst")

    def __init__(self, points: np.ndarray, rows: np.ndarray, centre: int = 0) -> None:
        own = points[rows]
        self.centre = points[centre]
        self.norm = float(np.linalg.norm(self.centre))
        apart = np.linalg.norm(own - self.centre, axis=1)
        self.radius = float(apart.max())
        self.rows, self.children, self.worst = rows, [], -np.inf
        if len(rows) <= LEAF or self.radius == 0:
            return
        # Farthest points in turn, until half the radius covers everything.
        nearest, owner = np.full(len(rows), np.inf), np.zeros(len(rows), int)
        pick, centres = int(apart.argmin()), []
        for child in range(_FANOUT):
            centres.append(int(rows[pick]))
            away = np.linalg.norm(own - own[pick], axis=1)
            closer = away < nearest
            nearest[closer], owner[closer] = away[closer], child
            pick = int(nearest.argmax())
            if nearest[pick] <= self.radius / 2:
                break
        self.children = [Node(points, rows[owner == c], centres[c]) for c in np.unique(owner)]


def _bound(q: Node, p: Node) -> float:
    return float(q.centre @ p.centre) + q.norm * p.radius + p.norm * q.radius + q.radius * p.radius


def largest_products(queries: np.ndarray, points: np.ndarray, first: np.ndarray, depth: int):
    """The ``depth`` candidates with the largest inner product for every query,
    as (query position, candidate position, score)."""
    best = np.full((len(queries), depth), -np.inf)
    whose = np.full((len(queries), depth), -1)
    ids = np.append(first, np.iinfo(np.int64).max)
    slack = 1e-9 * (1 + np.abs(queries).max() * np.abs(points).max() * queries.shape[1])

    def visit(q: Node, p: Node) -> None:
        if _bound(q, p) + slack < q.worst:
            return
        if p.children and (not q.children or p.radius >= q.radius):
            for child in sorted(p.children, key=lambda c: -_bound(q, c)):
                visit(q, child)
        elif q.children:
            for child in q.children:
                visit(child, p)
            q.worst = min(c.worst for c in q.children)
        else:
            scores = queries[q.rows] @ points[p.rows].T
            # Only queries that meet their worst score here have lists to mend.
            gains = (scores >= best[q.rows, -1:]).any(1)
            if not gains.any():
                return
            mended = q.rows[gains]
            scores = np.concatenate([best[mended], scores[gains]], 1)
            rows = np.concatenate([whose[mended], np.broadcast_to(p.rows, (len(mended), len(p.rows)))], 1)
            order = np.lexsort((ids[rows], -scores))[:, :depth]
            best[mended] = np.take_along_axis(scores, order, 1)
            whose[mended] = np.take_along_axis(rows, order, 1)
            q.worst = float(best[q.rows, -1].min())

    visit(Node(queries, np.arange(len(queries))), Node(points, np.arange(len(points))))
    i, n = np.nonzero(whose >= 0)
    return i, whose[i, n], best[i, n]


def exact_top_products(
    table: DataFrame, is_query, k: int = 5, key: str = "vec_id", vector: str = "embedding", scale: int = 256
) -> DataFrame:
    """``query_id, rank, id, score`` (LONG): for each row of ``table`` with
    ``is_query(key column)``, the ``k`` other rows with the largest inner
    product of components rounded down to 1/``scale``.

    Equal scores go to the smaller id.  Vectors that are null or empty, or hold
    null or non-finite components, take no part; of rows with the same key one
    counts.  With fewer than ``k`` other rows all are returned.
    """
    rows = clean_vectors(table, key, vector, lambda v: F.lit(True))
    whole = F.transform("v", lambda x: F.floor(x * scale).cast("double"))
    rows = stored(rows.select("id", whole.alias("v")), "vectors")
    classes = copies_as_one(rows, k + 1).withColumn("bucket", F.lit(0))
    asked = rows.where(is_query(F.col("id")))
    asked_once = stored(asked.groupBy("v").agg(F.min("id").alias("first")), "queries")
    found = search_blocks(classes, asked_once.withColumn("bucket", F.lit(0)), largest_products, k + 1)
    queries = asked.join(asked_once, "v").select("id", F.col("first").alias("query"))
    return best_rows(found, queries, k).withColumn("score", F.col("score").cast("long"))
