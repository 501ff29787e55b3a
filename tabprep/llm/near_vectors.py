"""Near-duplicate vectors: Euclidean locality-sensitive hashing and exact cosines.

Vectors are scaled to length one, projected on random directions and rounded
down to steps; vectors that agree in all steps of a table share a bucket there.
Only vectors that share a bucket are compared, and every comparison is exact.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabprep.llm.batches import (
    PLACE,
    local_roots,
    meeting_places,
    sorted_groups,
    stored,
    vectors,
)
from tabprep.llm.components import components

STEP = 2.0
RECALL = 0.9999
# Unrelated vectors that a vector may expect to meet, over all rows, in one table.
STRANGERS = 0.1
BLOCK_ROWS = 1024
SEED = 20240229


def _agreement(distance: float, step: float) -> float:
    """Chance that two vectors this far apart fall into the same step of one projection."""
    c = step / distance
    normal = 0.5 * math.erfc(c / math.sqrt(2))
    return 1 - 2 * normal - 2 / (math.sqrt(2 * math.pi) * c) * (1 - math.exp(-c * c / 2))


def table_plan(rows: int, cosine: float, recall: float = RECALL, step: float = STEP) -> tuple[int, int]:
    """Projections per table, and tables.

    Enough projections that a vector shares a bucket with about ``STRANGERS``
    unrelated ones out of ``rows``, as each such meeting moves its values, and enough tables that a pair at exactly ``cosine`` is missed
    with a chance of at most 1 - ``recall``.
    """
    near = _agreement(math.sqrt(2 - 2 * cosine), step)
    far = _agreement(math.sqrt(2), step)
    projections = max(1, math.ceil(math.log(max(rows, 2) / STRANGERS) / -math.log(far)))
    return projections, math.ceil(math.log(1 - recall) / math.log(1 - near**projections))


class Buckets:
    """Bucket keys of vectors in every table; the same whatever batch a vector comes in."""

    def __init__(self, projections: int, tables: int, step: float = STEP):
        self.shape, self.step = (tables, projections), step
        rng = np.random.default_rng(SEED)
        self.shifts = rng.uniform(0, step, tables * projections)
        self.mixers = rng.integers(1, 2**62, tables * projections, dtype=np.int64) * 2 + 1

    def keys(self, unit: np.ndarray) -> np.ndarray:
        # Filled row by row, so directions agree for vectors of different lengths.
        directions = np.random.default_rng(SEED + 1).standard_normal((unit.shape[1], len(self.shifts)))
        steps = np.floor((unit @ directions + self.shifts) / self.step).astype(np.int64)
        mixed = (steps * self.mixers).reshape(len(unit), *self.shape).sum(axis=2)
        return mixed ^ (mixed >> 29)


def unit_rows(column) -> tuple[np.ndarray, np.ndarray]:
    """Vectors scaled to length one, and which of them have a direction."""
    matrix, usable = vectors(column)
    largest = np.abs(matrix).max(axis=1, initial=0.0)
    usable &= largest > 0
    matrix /= np.where(usable, largest, 1.0)[:, None]
    lengths = np.linalg.norm(matrix, axis=1)
    return matrix / np.where(usable, lengths, 1.0)[:, None], usable


def near_duplicates(
    embeddings: DataFrame,
    cosine: float = 0.98,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
    label: str = "label",
    recall: float = RECALL,
) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every vector.

    Two vectors are linked when their labels are equal and not null and their
    cosine, in double precision, is at least ``cosine``. ``n_links`` counts the
    vectors linked directly, ``component_id`` is the smallest id reachable by
    links and ``kept`` says that it is the vector's own. Vectors that are null,
    empty, zero or hold null or non-finite components link with nothing. Rows
    that repeat an id are one vector, the smallest of them; a null id links with
    nothing and is kept; other columns are ignored.

    A crowded bucket is dealt into blocks that meet pairwise, each pair of
    vectors is counted in the first table where it shares a bucket, and a block
    returns one row per vector, so no group of copies is expanded into pairs.
    """
    rows = stored(
        embeddings.select(
            F.col(vec_id).cast("long").alias("vec_id"),
            F.struct(
                F.col(label).cast("string").alias("label"),
                F.col(embedding).cast("array<double>").alias("vector"),
            ).alias("row"),
        )
        .groupBy("vec_id")
        .agg(F.min("row").alias("row"))
        .select("vec_id", "row.label", "row.vector"),
        "vectors",
    )
    comparable = rows.where("vec_id is not null and label is not null and vector is not null")
    largest = comparable.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    buckets = Buckets(*table_plan(largest, cosine, recall))
    tables = buckets.shape[0]

    def hashed(batches):
        for batch in batches:
            unit, usable = unit_rows(batch.column("vector"))
            if not usable.any():
                continue
            keys = buckets.keys(unit[usable])
            ids = batch.column("vec_id").to_numpy()[usable]
            labels = batch.column("label").filter(pa.array(usable)).take(
                pa.array(np.repeat(np.arange(len(ids)), tables))
            )
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.repeat(ids, tables)),
                    labels,
                    pa.array(np.tile(np.arange(tables, dtype=np.int32), len(ids))),
                    pa.array(keys.ravel()),
                ],
                ["vec_id", "label", "table", "steps"],
            )

    placed = comparable.mapInArrow(hashed, "vec_id long, label string, table int, steps long").select(
        "vec_id", "table", F.xxhash64("label", "table", "steps").alias("bucket")
    )
    shared = placed.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    met = meeting_places(
        placed.join(shared, "bucket").join(comparable, "vec_id"), "bucket", "vec_id", "size", BLOCK_ROWS
    )

    def compare(batches):
        for group in sorted_groups(batches, ["bucket", *PLACE]):
            own = group.column("own_block").to_numpy()
            left = own == group.column("left_block")[0].as_py()
            right = own == group.column("right_block")[0].as_py()
            ids = group.column("vec_id").to_numpy()
            labels = np.unique(group.column("label").to_pylist(), return_inverse=True)[1]
            unit, _ = unit_rows(group.column("vector"))
            a, b = ids[left], ids[right]
            linked = unit[left] @ unit[right].T >= cosine
            linked &= labels[left][:, None] == labels[right][None, :]
            table = group.column("table")[0].as_py()
            if table and linked.any():
                keys = buckets.keys(unit)
                for t in range(table):  # pairs that met in an earlier table were counted there
                    linked &= keys[left, t][:, None] != keys[right, t][None, :]
            same = a[:, None] == b[None, :]
            linked &= ~same
            if not linked.any():
                continue
            within = left.all() and right.all()
            links = [linked.sum(axis=1)] if within else [linked.sum(axis=1), linked.sum(axis=0)]
            roots = local_roots(a, b, linked | same)
            roots = roots[:1] if within else roots
            nodes = [a] if within else [a, b]
            n, r, i = (np.concatenate(x) for x in (links, roots, nodes))
            some = n > 0
            yield pa.RecordBatch.from_arrays(
                [pa.array(i[some]), pa.array(n[some].astype(np.int64)), pa.array(r[some])],
                ["vec_id", "links", "root"],
            )

    found = stored(met.mapInArrow(compare, "vec_id long, links long, root long"), "vector-links")
    counts = found.groupBy("vec_id").agg(F.sum("links").alias("n_links"))
    groups = components(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    return (
        rows.select("vec_id")
        .join(counts, "vec_id", "left")
        .join(groups.withColumnRenamed("id", "vec_id"), "vec_id", "left")
        .select(
            "vec_id",
            F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
            F.coalesce("component", "vec_id").alias("component_id"),
            F.col("component").isNull().alias("kept"),
        )
    )
