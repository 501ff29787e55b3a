"""Exact top-k inner products by searching a tree of queries against a tree of vectors.

Both trees cover their rows by balls: a node's centres are picked farthest
first, so they lie at least a covering radius apart, and every row belongs to
its nearest centre. A pair of nodes is dropped when no score its radii allow
reaches the worst kth score among the node's queries.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabprep.llm.batches import sorted_groups, vectors

LEAF_ROWS = 1024
CENTRES = 16
BLOCK_ROWS = 4096


class Ball:
    """A node: rows, their centre and covering radius, and the balls inside it."""

    def __init__(self, points: np.ndarray, rows: np.ndarray):
        self.rows = rows
        inside = points[rows]
        self.centre = inside[0]
        near = np.linalg.norm(inside - self.centre, axis=1)
        self.radius = near.max()
        self.norm = np.linalg.norm(self.centre)
        self.balls: list[Ball] = []
        if len(rows) <= LEAF_ROWS or self.radius == 0:
            return
        owner = np.zeros(len(rows), np.int64)
        centres = [0]
        while len(centres) < CENTRES and near.max() > self.radius / 2:
            new = int(near.argmax())
            distance = np.linalg.norm(inside - inside[new], axis=1)
            closer = distance < near
            owner[closer] = len(centres)
            near = np.minimum(near, distance)
            centres.append(new)
        for k, c in enumerate(centres):
            own = np.flatnonzero(owner == k)
            own = np.concatenate([[c], own[own != c]])
            self.balls.append(Ball(points, rows[own]))

    def highest(self, other: Ball) -> float:
        """No row of this ball and row of the other have a higher inner product."""
        return (
            self.centre @ other.centre
            + self.radius * other.norm
            + other.radius * self.norm
            + self.radius * other.radius
        )


class Search:
    """The k best candidates of every query so far, ties to the smaller id."""

    def __init__(self, queries, query_ids, points, ids, k):
        # Candidates in id order, so that the place of a row settles ties.
        order = np.argsort(ids, kind="stable")
        self.points, self.ids = points[order], ids[order]
        self.queries, self.query_ids, self.k = queries, query_ids, k
        self.scores = np.full((len(queries), k), -np.inf)
        self.places = np.full((len(queries), k), len(ids))
        if len(queries) and len(ids):
            self.visit(Ball(self.queries, np.arange(len(queries))), Ball(self.points, np.arange(len(ids))))

    def visit(self, q: Ball, d: Ball) -> None:
        # Scores are whole numbers; half of one covers rounding in the radii.
        if q.highest(d) < self.scores[q.rows, -1].min() - 0.5:
            return
        if d.balls and (not q.balls or d.radius >= q.radius):
            for ball in sorted(d.balls, key=q.highest, reverse=True):
                self.visit(q, ball)
        elif q.balls:
            for ball in q.balls:
                self.visit(ball, d)
        else:
            self.compare(q.rows, d.rows)

    def compare(self, queries: np.ndarray, rows: np.ndarray) -> None:
        scores = self.queries[queries] @ self.points[rows].T
        scores[self.query_ids[queries][:, None] == self.ids[rows][None, :]] = -np.inf
        # Only scores that reach the kth best so far, or among these rows, can enter.
        least = self.scores[queries, -1]
        if len(rows) > self.k:
            new = np.isneginf(least)
            least[new] = np.partition(scores[new], -self.k, axis=1)[:, -self.k]
        at, column = np.nonzero((scores >= least[:, None]) & (scores > -np.inf))
        if not len(at):
            return
        changed = np.unique(at)
        own = queries[changed]
        query = np.concatenate([np.repeat(changed, self.k), at])
        score = np.concatenate([self.scores[own].ravel(), scores[at, column]])
        place = np.concatenate([self.places[own].ravel(), rows[column]])
        order = np.lexsort((place, -score, query))
        # Each changed query has at least k entries here; the first k are its best.
        first = np.searchsorted(query[order], changed)
        best = order[first[:, None] + np.arange(self.k)]
        self.scores[own], self.places[own] = score[best], place[best]


def whole_components(matrix: np.ndarray) -> np.ndarray:
    return np.floor(256.0 * matrix)


def top_scores(
    embeddings: DataFrame,
    is_query: str,
    k: int = 5,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of each query's k best rows.

    Components x count as floor(256 x); the score is the inner product. Queries
    are the rows for which the SQL condition ``is_query`` holds; candidates are
    all rows but those with the query's own id. Ties go to the smaller id.
    Vectors that are null, empty or hold null or non-finite components, and null
    ids, take no part; shorter vectors are padded with zeros. Of rows that repeat
    a query's id, the smallest vector asks; repeated candidates count each.

    Blocks of queries meet blocks of rows, one task a pair; each pair returns k
    rows per query, from which the best are kept.
    """
    rows = embeddings.where(F.col(vec_id).isNotNull() & F.col(embedding).isNotNull()).select(
        F.col(vec_id).cast("long").alias("vec_id"),
        F.col(embedding).cast("array<double>").alias("vector"),
        F.coalesce(F.expr(is_query), F.lit(False)).alias("asks"),
    )
    n_rows, n_queries = rows.agg(F.count("*"), F.count_if("asks")).first()
    row_blocks, query_blocks = (max(1, -(-n // block_rows)) for n in (n_rows, n_queries))

    def block(n: int):
        return F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")

    def every(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    queries = rows.where("asks").groupBy("vec_id").agg(F.min("vector").alias("vector"))
    queries = queries.select(
        "vec_id", "vector", F.lit(True).alias("asks"), block(query_blocks).alias("query_block")
    ).withColumn("row_block", every(row_blocks))
    candidates = rows.select(
        "vec_id", "vector", F.lit(False).alias("asks"), block(row_blocks).alias("row_block")
    ).withColumn("query_block", every(query_blocks))
    place = ["row_block", "query_block"]
    met = queries.unionByName(candidates).repartition(row_blocks * query_blocks, *place)

    def search(batches):
        for group in sorted_groups(batches, place):
            asks = group.column("asks").to_numpy()
            ids = group.column("vec_id").to_numpy()
            matrix, usable = vectors(group.column("vector"))
            matrix = whole_components(matrix)
            q, d = usable & asks, usable & ~asks
            found = Search(matrix[q], ids[q], matrix[d], ids[d], k)
            at, column = np.nonzero(np.isfinite(found.scores))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(found.query_ids[at]),
                    pa.array(found.ids[found.places[at, column]]),
                    pa.array(found.scores[at, column].astype(np.int64)),
                ],
                ["query_id", "vec_id", "score"],
            )

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        met.sortWithinPartitions(*place)
        .mapInArrow(search, "query_id long, vec_id long, score long")
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
