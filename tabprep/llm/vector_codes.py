"""Vectors compressed to short codes: every part of a vector becomes the number of a codebook entry.

Chunks of vectors are written once as flat blocks: within a chunk, the values of
each part are sorted along a Hilbert curve and cut into blocks that store their
lowest and highest values and their sums. In each round, the distances between a
block's box and the codebook's entries leave a short list of entries that can be
nearest to any of its rows. A block with one entry left adds its stored sums; the
rows of the others are compared with their lists. All arithmetic is on whole numbers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabprep.llm.batches import stored, vectors
from tabprep.operators.joins import salted_join

PARTS = 16
ENTRIES = 64
ROUNDS = 2

CHUNK_ROWS = 4096
BLOCK_ROWS = 32
# Components are kept within this size, where sums of squares stay exact.
LARGEST = 2**20

CHUNK_SCHEMA = (
    "n int, ids array<long>, labels array<string>, places binary, points binary, "
    "lows binary, highs binary, sums binary"
)


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places along a Hilbert curve of rows of cells in [0, 2**bits); bits times columns is at most 62."""
    x = cells.astype(np.int64).T.copy()
    q = 1 << (bits - 1)
    while q > 1:
        for axis in x:
            high = (axis & q) > 0
            swapped = np.where(high, 0, (x[0] ^ axis) & (q - 1))
            x[0] ^= np.where(high, q - 1, swapped)
            axis ^= swapped
        q >>= 1
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    q = 1 << (bits - 1)
    while q > 1:
        flip ^= np.where(x[-1] & q, q - 1, 0)
        q >>= 1
    x ^= flip
    keys = np.zeros_like(x[0])
    for bit in reversed(range(bits)):
        for axis in x:
            keys = (keys << 1) | ((axis >> bit) & 1)
    return keys


def _hilbert_order(parts: np.ndarray) -> np.ndarray:
    """The order of the rows of each part, (parts, rows, width), along the curve through its own box."""
    axes = parts[:, :, :62]
    bits = max(1, min(10, 62 // max(axes.shape[2], 1)))
    low = axes.min(axis=1, keepdims=True)
    span = np.maximum(axes.max(axis=1, keepdims=True) - low, 1)
    cells = (axes - low) * ((1 << bits) - 1) // span
    return np.stack([np.argsort(hilbert_keys(c, bits), kind="stable") for c in cells])


class Blocks:
    """A chunk's parts, each in Hilbert order and cut into blocks with boxes and sums."""

    def __init__(self, places, points, lows, highs, sums):
        self.places, self.points, self.lows, self.highs, self.sums = places, points, lows, highs, sums

    @classmethod
    def of(cls, parts: np.ndarray) -> Blocks:
        places = _hilbert_order(parts)
        points = np.take_along_axis(parts, places[:, :, None], axis=1)
        starts = np.arange(0, points.shape[1], BLOCK_ROWS)
        lows, highs, sums = (f.reduceat(points, starts, axis=1) for f in (np.minimum, np.maximum, np.add))
        return cls(places, points, lows, highs, sums)

    def cells(self) -> list[bytes]:
        return [
            self.places.astype("<i4").tobytes(),
            self.points.astype("<i4").tobytes(),
            self.lows.astype("<i4").tobytes(),
            self.highs.astype("<i4").tobytes(),
            self.sums.astype("<i8").tobytes(),
        ]

    @classmethod
    def from_cells(cls, n: int, parts: int, places, points, lows, highs, sums) -> Blocks:
        def whole(cell, kind: str, rows: int) -> np.ndarray:
            flat = np.frombuffer(cell, kind)
            return flat.reshape(parts, rows, flat.size // (parts * rows)).astype(np.int64)

        n_blocks = -(-n // BLOCK_ROWS)
        return cls(
            whole(places, "<i4", n)[:, :, 0],
            whole(points, "<i4", n),
            whole(lows, "<i4", n_blocks),
            whole(highs, "<i4", n_blocks),
            whole(sums, "<i8", n_blocks),
        )

    def shortlists(self, part: int, entries: np.ndarray) -> np.ndarray:
        """Per block, which entries can be the nearest one of a row in its box."""
        low, high = self.lows[part][:, None, :], self.highs[part][:, None, :]
        outside = np.maximum(np.maximum(low - entries, entries - high), 0)
        across = np.maximum(np.abs(entries - low), np.abs(high - entries))
        nearest, farthest = (outside**2).sum(axis=2), (across**2).sum(axis=2)
        return nearest <= farthest.min(axis=1, keepdims=True)

    def nearest(self, part: int, entries: np.ndarray, wanted: np.ndarray, lists: np.ndarray):
        """The nearest listed entry of every row in the ``wanted`` blocks, and its squared distance.

        Returns the rows' places in Hilbert order, the entries and the distances;
        ties go to the lower entry.
        """
        rows = wanted[:, None] * BLOCK_ROWS + np.arange(BLOCK_ROWS)
        real = rows < self.points.shape[1]
        points = self.points[part][np.where(real, rows, 0)]
        length = lists.sum(axis=1)
        # Listed entries first, each list in rising order; what fills shorter lists never wins.
        chosen = np.argsort(~lists, axis=1, kind="stable")[:, : length.max()]
        listed = entries[chosen]
        # |p|^2 - 2 p.e + |e|^2 on whole numbers below 2^53, exact in double precision.
        distance = (listed**2).sum(axis=2)[:, None, :] - 2 * (
            points.astype(np.float64) @ listed.transpose(0, 2, 1).astype(np.float64)
        )
        distance += (points**2).sum(axis=2)[:, :, None]
        distance[np.broadcast_to(np.arange(chosen.shape[1]) >= length[:, None, None], distance.shape)] = np.inf
        best = distance.argmin(axis=2)
        entry = np.take_along_axis(chosen, best, axis=1)
        error = np.take_along_axis(distance, best[:, :, None], axis=2)[:, :, 0]
        return rows[real], entry[real], error[real].astype(np.int64)

    def totals(self, codebooks: np.ndarray) -> np.ndarray:
        """Per part and entry, the sums of the rows nearest to it, and their number in the last column."""
        n_parts, n_entries, width = codebooks.shape
        found = np.zeros((n_parts, n_entries, width + 1), np.int64)
        n = self.points.shape[1]
        sizes = np.minimum(BLOCK_ROWS, n - np.arange(0, n, BLOCK_ROWS))
        for part, entries in enumerate(codebooks):
            lists = self.shortlists(part, entries)
            settled = lists.sum(axis=1) == 1
            owner = lists[settled].argmax(axis=1)
            np.add.at(found[part], owner, np.column_stack([self.sums[part][settled], sizes[settled]]))
            if not settled.all():
                open_blocks = np.flatnonzero(~settled)
                rows, entry, _ = self.nearest(part, entries, open_blocks, lists[open_blocks])
                values = np.column_stack([self.points[part][rows], np.ones(len(rows), np.int64)])
                for column in range(width + 1):
                    found[part, :, column] += np.bincount(
                        entry, weights=values[:, column], minlength=n_entries
                    ).astype(np.int64)
        return found

    def codes(self, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every row's entry per part and its summed squared distance, in the chunk's own order."""
        n_parts, n = self.places.shape
        codes, errors = np.zeros((n, n_parts), np.int64), np.zeros(n, np.int64)
        blocks = np.arange(-(-n // BLOCK_ROWS))
        for part, entries in enumerate(codebooks):
            rows, entry, error = self.nearest(part, entries, blocks, self.shortlists(part, entries))
            own = self.places[part][rows]
            codes[own, part] = entry
            errors[own] += error
        return codes, errors


def whole_parts(column: pa.Array, parts: int, width: int) -> np.ndarray:
    """The vectors' components as whole numbers, floor(256 x), shaped (parts, rows, width)."""
    matrix, _ = vectors(column)
    whole = np.zeros((len(matrix), parts * width))
    whole[:, : matrix.shape[1]] = np.clip(np.floor(256.0 * matrix), -LARGEST, LARGEST)
    return whole.astype(np.int64).reshape(len(matrix), parts, width).transpose(1, 0, 2)


def _chunks(batches, rows: int) -> Iterator[pa.Table]:
    """The batches' rows in tables of ``rows`` rows, the last one shorter."""
    held, size = [], 0
    for batch in batches:
        start = 0
        while start < batch.num_rows:
            piece = batch.slice(start, rows - size)
            held.append(piece)
            size += piece.num_rows
            start += piece.num_rows
            if size == rows:
                yield pa.Table.from_batches(held)
                held, size = [], 0
    if held:
        yield pa.Table.from_batches(held)


def _usable(vector: Column) -> Column:
    """Whether the vector is present and all its components are finite numbers."""
    return vector.isNotNull() & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))
    )


def compress_vectors(
    embeddings: DataFrame,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
    label: str = "label",
    parts: int = PARTS,
    entries: int = ENTRIES,
    rounds: int = ROUNDS,
) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks they refer to.

    The table has ``vec_id``, ``label`` (as text), ``code`` (binary, one byte per
    part) and ``error`` (squared distances to the entries, summed over the parts).
    The codebooks are an array (parts, entries, width) of whole numbers.

    Components x count as floor(256 x), held within 2**20. Vectors are cut into
    ``parts`` equal parts; shorter ones, and a length that ``parts`` does not
    divide, are padded with zeros. Each part's codebook starts as that part of the
    vectors with the ``entries`` (at most 256) smallest ids, nulls last; fewer vectors give
    fewer entries. Each round assigns every row to its nearest entry, ties to the
    lower one, and moves each entry to the floor of its rows' mean; unused entries
    stay. Rows whose vector is null or holds null or non-finite components are left
    out; repeated rows are coded each; other columns are ignored.
    """
    if not 1 <= entries <= 256:
        raise ValueError("a code byte can name 1 to 256 entries")
    rows = embeddings.select(
        F.col(vec_id).cast("long").alias("vec_id"),
        F.col(label).cast("string").alias("label"),
        F.col(embedding).cast("array<double>").alias("vector"),
    ).where(_usable(F.col("vector")))
    longest = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    width = max(1, -(-longest // parts))
    first = rows.orderBy(F.asc_nulls_last("vec_id"), "vector").limit(entries).select("vector").collect()
    codebooks = whole_parts(pa.array([r.vector for r in first], pa.list_(pa.float64())), parts, width)

    def pack(batches):
        for chunk in _chunks(batches, CHUNK_ROWS):
            blocks = Blocks.of(whole_parts(chunk.column("vector"), parts, width))
            cells = [[chunk.num_rows], [chunk.column("vec_id").to_pylist()], [chunk.column("label").to_pylist()]]
            kinds = [pa.int32(), pa.list_(pa.int64()), pa.list_(pa.string())] + [pa.binary()] * 5
            cells += [[c] for c in blocks.cells()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(cells, kinds)],
                ["n", "ids", "labels", "places", "points", "lows", "highs", "sums"],
            )

    packed = stored(rows.mapInArrow(pack, CHUNK_SCHEMA), "vector-blocks")
    arrays = ["places", "points", "lows", "highs", "sums"]

    def chunks(batches) -> Iterator[tuple[dict, Blocks]]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                yield row, Blocks.from_cells(row["n"].as_py(), parts, *[row[a].as_buffer() for a in arrays])

    for _ in range(rounds if first else 0):
        now = codebooks

        def sum_up(batches):
            found = np.zeros((*now.shape[:2], width + 1), np.int64)
            for _, blocks in chunks(batches):
                found += blocks.totals(now)
            flat = found.ravel()
            used = np.flatnonzero(np.repeat(found[:, :, -1].ravel() > 0, width + 1))
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(flat[used])], ["slot", "total"])

        # As many sums as the codebooks have numbers, whatever the table's size.
        sums = packed.select("n", *arrays).mapInArrow(sum_up, "slot long, total long")
        totals = np.zeros((*now.shape[:2], width + 1), np.int64)
        for slot, total in sums.groupBy("slot").agg(F.sum("total")).collect():
            totals.ravel()[slot] = total
        count = totals[:, :, -1:]
        codebooks = np.where(count > 0, totals[:, :, :-1] // np.maximum(count, 1), now)

    def assign(batches):
        for row, blocks in chunks(batches):
            codes, errors = blocks.codes(codebooks)
            text = codes.astype(np.uint8).tobytes()
            yield pa.RecordBatch.from_arrays(
                [
                    row["ids"].values,
                    row["labels"].values,
                    pa.array([text[i : i + parts] for i in range(0, len(text), parts)], pa.binary()),
                    pa.array(errors),
                ],
                ["vec_id", "label", "code", "error"],
            )

    coded = packed.mapInArrow(assign, "vec_id long, label string, code binary, error long")
    return coded, codebooks


def with_label_errors(coded: DataFrame) -> DataFrame:
    """Add ``label_error``: the error summed over all rows of the label, null labels together.

    The rows are written once. Labels that hold a large share of them are spread
    over many tasks when the sums are joined back.
    """
    # A present key for every row, so that null labels find their sum too.
    keyed = stored(coded.withColumn("label_key", F.coalesce(F.concat(F.lit("="), "label"), F.lit(""))), "vector-codes")
    totals = keyed.groupBy("label_key").agg(F.sum("error").alias("label_error"), F.count("*").alias("label_rows"))
    return salted_join(keyed, totals, "label_key", "label_rows", salt_by=["vec_id"]).drop("label_key", "label_rows")


def codebook_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components in decimal, by part, entry and place within the part."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
