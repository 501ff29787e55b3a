"""Arrow batches inside tasks: texts, vectors, and groups of sorted rows."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabprep.session import fresh_work_folder

# Texts are worked on in slices of about this many characters, so that the
# arrays built from them stay small whatever the batch holds.
SLICE_CHARS = 4_000_000


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows written as Parquet to the shared work folder and read back.

    Later steps read the files, so neither they nor a lost executor repeat the
    work before this point.
    """
    path = fresh_work_folder(df.sparkSession, "llm", name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def text_slices(
    batches: Iterable[pa.RecordBatch], text: str = "text", chars: int = SLICE_CHARS
) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Slices of the batches with their texts as strings; a null text is empty."""
    for batch in batches:
        texts = [t or "" for t in batch.column(text).to_pylist()]
        start = size = 0
        for i, t in enumerate(texts):
            size += len(t)
            if size >= chars:
                yield batch.slice(start, i + 1 - start), texts[start : i + 1]
                start, size = i + 1, 0
        if start < len(texts):
            yield batch.slice(start), texts[start:]


def sorted_groups(batches: Iterable[pa.RecordBatch], keys: Sequence[str]) -> Iterator[pa.Table]:
    """One table per run of equal integer ``keys`` in batches sorted by them."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_numpy() for k in keys]
        changed = np.zeros(batch.num_rows - 1, bool)
        for c in columns:
            changed |= c[1:] != c[:-1]
        edges = [0, *(np.flatnonzero(changed) + 1).tolist(), batch.num_rows]
        for a, b in zip(edges, edges[1:]):
            key = tuple(c[a] for c in columns)
            if held and key != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
            last = key
    if held:
        yield pa.Table.from_batches(held)


def meeting_places(rows: DataFrame, group: str, item: str, size: str, block_rows: int) -> DataFrame:
    """Rows laid out so that any two rows of a group meet in exactly one place.

    ``size`` holds the number of rows of the row's group. A group is dealt into
    blocks of about ``block_rows`` rows by a hash of ``item``; each pair of its
    blocks (``left_block`` <= ``right_block``) is one place, so a task never
    holds more than two blocks however large the group. ``own_block`` tells
    which of the two a row comes from. The result is partitioned and sorted by
    place, ready for ``sorted_groups``.
    """
    blocks = F.ceil(F.col(size) / F.lit(block_rows)).cast("int")
    placed = (
        rows.withColumn("own_block", F.pmod(F.xxhash64(item), blocks).cast("int"))
        .withColumn("other_block", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .withColumn("left_block", F.least("own_block", "other_block"))
        .withColumn("right_block", F.greatest("own_block", "other_block"))
        .drop("other_block")
    )
    place = [group, "left_block", "right_block"]
    return placed.repartition(*place).sortWithinPartitions(*place)


PLACE = ("left_block", "right_block")


def local_roots(left: np.ndarray, right: np.ndarray, linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest id reachable by ``linked`` from each id of both sides.

    ``linked[i, j]`` says that ``left[i]`` and ``right[j]`` are linked. When both
    sides are the same ids the diagonal must be set.
    """
    left_root, right_root = left.copy(), right.copy()
    left_open = linked.any(axis=1)
    right_open = linked.any(axis=0)
    for start in np.flatnonzero(left_open):
        if not left_open[start]:
            continue
        front = np.array([start])
        lefts, rights = [], []
        while front.size:
            left_open[front] = False
            lefts.append(front)
            reached = np.flatnonzero(linked[front].any(axis=0) & right_open)
            right_open[reached] = False
            rights.append(reached)
            front = np.flatnonzero(linked[:, reached].any(axis=1) & left_open)
        a, b = np.concatenate(lefts), np.concatenate(rights)
        low = min(left[a].min(), right[b].min())
        left_root[a] = low
        right_root[b] = low
    return left_root, right_root


def vectors(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's vectors as rows of a float64 matrix, and which rows are usable.

    A null or empty vector, or one with a null or non-finite component, is not
    usable and reads as zeros. Shorter vectors are padded with zeros.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    usable = np.asarray(column.is_valid())
    offsets = column.offsets.to_numpy()
    lengths = np.where(usable, np.diff(offsets), 0)
    flat = column.values.to_numpy(zero_copy_only=False).astype(np.float64)
    matrix = np.zeros((len(column), int(lengths.max(initial=0))))
    inside = np.arange(matrix.shape[1])[None, :] < lengths[:, None]
    at = (offsets[:-1, None] + np.arange(matrix.shape[1])[None, :])[inside]
    matrix[inside] = flat[at]
    usable = usable & (lengths > 0) & np.isfinite(matrix).all(axis=1)
    matrix[~usable] = 0.0
    return matrix, usable

