"""Exact nearest vectors by inner product, found by searching two cover trees together.

Queries and candidates are dealt out in blocks, and each task meets one block of either.  It builds a cover tree of
both: nested balls of shrinking radius.  A pair of balls is passed over if no vector of one can score against a query
of the other as high as the worst k-th score that these queries have so far.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.session import saved

QUERY_BLOCK, DATA_BLOCK = 4096, 16384
LEAF, SHRINK = 256, 0.7


@dataclass
class Ball:
    """A node of a cover tree: all its members lie within `radius` of `centre`."""

    members: np.ndarray
    centre: np.ndarray
    radius: float
    children: list[Ball] = field(default_factory=list)


def cover_tree(points: np.ndarray, members: np.ndarray | None = None) -> Ball:
    """Cover tree of the rows of `points`.

    Each level covers a ball's members by balls of a smaller radius around some of them.  A ball stays whole if it is
    small, or if its members lie so far apart that balls would hold but a few each.
    """
    members = np.arange(len(points)) if members is None else members
    centre = points[members].mean(axis=0)
    ball = Ball(members, centre, float(np.sqrt(((points[members] - centre) ** 2).sum(axis=1).max(initial=0))))
    if len(members) <= LEAF or not ball.radius:
        return ball
    left, parts = members, []
    while len(left):
        if len(parts) * LEAF > 2 * len(members):
            return ball
        near = ((points[left] - points[left[0]]) ** 2).sum(axis=1) <= (SHRINK * ball.radius) ** 2
        parts.append(left[near])
        left = left[~near]
    if len(parts) > 1:
        ball.children = [cover_tree(points, part) for part in parts]
    return ball


def dual_search(queries: np.ndarray, points: np.ndarray, own: np.ndarray, k: int) -> np.ndarray:
    """For each query the k best of `points` as keys, score * len(points) + (len(points) - 1 - index); -1 << 62: none.

    Equal scores prefer the smaller index.  `own` has each query's own index among the points, or -1.
    """
    n, none = len(points), -1 << 62
    best = np.full((len(queries), k), none, np.int64)
    top_q, top_p = cover_tree(queries), cover_tree(points)

    def bound(q: Ball, p: Ball) -> float:
        a, b = np.linalg.norm(q.centre), np.linalg.norm(p.centre)
        most = q.centre @ p.centre + a * p.radius + b * q.radius + q.radius * p.radius
        return most + 1e-6 * (1 + abs(most))

    order, heap = 1, [(-bound(top_q, top_p), 0, top_q, top_p)]
    while heap:
        most, _, q, p = heapq.heappop(heap)
        worst = best[q.members, 0].min()
        if worst != none and -most < worst // n:
            continue
        if q.children or p.children:
            for x in q.children or [q]:
                for y in p.children or [p]:
                    heapq.heappush(heap, (-bound(x, y), order, x, y))
                    order += 1
            continue
        for rows in np.array_split(q.members, max(1, len(q.members) * len(p.members) >> 21)):
            keys = (queries[rows] @ points[p.members].T).astype(np.int64) * n + (n - 1 - p.members)
            keys[own[rows][:, None] == p.members] = none
            both = np.concatenate((best[rows], keys), axis=1)
            kept = np.partition(both, both.shape[1] - k, axis=1)[:, -k:]
            best[rows] = np.sort(kept, axis=1)
    return best[:, ::-1]


def _matches(k: int) -> Callable:
    def run(table: pa.Table) -> pa.Table:
        is_query = table.column("is_query").to_numpy()
        ids, rows = table.column("id").to_numpy(), table.column("row").to_numpy()
        vectors = np.array(table.column("vector").to_pylist(), np.float64).reshape(len(ids), -1)
        at = np.flatnonzero(~is_query)
        at = at[np.lexsort((rows[at], ids[at]))]
        q = np.flatnonzero(is_query)
        place = {row: i for i, row in enumerate(rows[at].tolist())}
        own = np.array([place.get(row, -1) for row in rows[q].tolist()], np.int64)
        if not len(at) or not len(q):
            best = np.zeros((len(q), 0), np.int64)
        else:
            best = dual_search(vectors[q], vectors[at], own, k)
        i, j = np.nonzero(best != -1 << 62)
        score, index = np.divmod(best[i, j], max(len(at), 1))
        index = len(at) - 1 - index
        return pa.table({"query_row": rows[q][i], "query_id": ids[q][i], "vec_id": ids[at][index], "score": score})

    return run


def grid_vector(embedding: Column, scale: int = 64) -> Column:
    """floor(scale * x) of each component; null if the vector is null or has a null or non-finite component."""
    finite = F.forall(embedding, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) != float("inf")), F.lit(False)))
    return F.when(finite, F.transform(embedding, lambda x: F.floor(x.cast("double") * scale)))


def top_matches(vectors: DataFrame, is_query: Column, k: int, id_column: str = "vec_id", vector_column: str = "embedding", scale: int = 64) -> DataFrame:
    """The `k` best matches of every query row among all other rows: query_id, rank (from 1), vec_id, score.

    The score is the inner product of the vectors on an integer grid; ties go to the smaller id.  Vectors that are null
    or hold a null or non-finite component take no part.  Vectors of different length do not meet.  Rows that share
    an id are rows of their own, each of which is found, and asks if it is a query.
    """
    grid = vectors.select(
        F.col(id_column).cast("long").alias("id"),
        F.coalesce(is_query, F.lit(False)).alias("is_query"),
        grid_vector(F.col(vector_column), scale).alias("vector"),
        F.monotonically_increasing_id().alias("row"),
    ).where("vector IS NOT NULL AND id IS NOT NULL AND size(vector) > 0")
    rows = saved(grid, "vectors")
    total, asked = rows.agg(F.count(F.lit(1)), F.count_if("is_query")).first()
    data_blocks, query_blocks = -(-total // DATA_BLOCK) or 1, -(-asked // QUERY_BLOCK) or 1
    block = F.pmod(F.xxhash64("row"), F.lit(1 << 40))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    data = rows.withColumn("is_query", F.lit(False)).withColumns({"d": (block % data_blocks).cast("int"), "q": every(query_blocks)})
    queries = rows.where("is_query").withColumns({"d": every(data_blocks), "q": (block % query_blocks).cast("int")})
    matches = data.unionByName(queries).groupBy("d", "q", F.size("vector")).applyInArrow(
        _matches(k), "query_row long, query_id long, vec_id long, score long"
    )
    best = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id")
    return matches.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
