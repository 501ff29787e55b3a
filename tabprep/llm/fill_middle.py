"""Fill-in-the-middle texts: cut a document at two line ends and move the middle part last.

Cuts are drawn in lines but taken in bytes. A Fenwick tree over fixed blocks of
the texts' bytes holds the line ends and code points of each block: descending it
by powers of two finds the block that a cut falls into, and only that block is
searched for the exact place. One tree serves all texts of a slice.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 256
SLICE_BYTES = 8_000_000

# What stands before the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"


class LineIndex:
    """Finds line ends and counts code points in UTF-8 bytes."""

    def __init__(self, data: np.ndarray):
        n_blocks = len(data) // BLOCK_BYTES + 1
        padded = np.zeros(n_blocks * BLOCK_BYTES, np.uint8)
        padded[: len(data)] = data
        self.blocks = padded.reshape(n_blocks, BLOCK_BYTES)
        # Node i sums the counts of the lowbit(i) blocks that end with block i - 1.
        self.size = 1 << (n_blocks - 1).bit_length()
        self.tree = np.zeros((self.size + 1, 2), np.int64)
        self.tree[1 : n_blocks + 1, 0] = self._line_ends(self.blocks).sum(axis=1)
        self.tree[1 : n_blocks + 1, 1] = self._code_points(self.blocks).sum(axis=1)
        step = 1
        while step < self.size:
            self.tree[2 * step :: 2 * step] += self.tree[step :: 2 * step]
            step *= 2

    @staticmethod
    def _line_ends(data: np.ndarray) -> np.ndarray:
        return data == ord("\n")

    @staticmethod
    def _code_points(data: np.ndarray) -> np.ndarray:
        return (data & 0xC0) != 0x80

    def before(self, places: np.ndarray) -> np.ndarray:
        """Line ends and code points before each byte place, as two columns."""
        block, inside = np.divmod(places, BLOCK_BYTES)
        nodes, totals = block.copy(), np.zeros((len(places), 2), np.int64)
        while nodes.any():
            totals += self.tree[nodes]  # node 0 is empty
            nodes &= nodes - 1
        ahead = np.arange(BLOCK_BYTES) < inside[:, None]
        data = self.blocks[block]
        totals[:, 0] += (self._line_ends(data) & ahead).sum(axis=1)
        totals[:, 1] += (self._code_points(data) & ahead).sum(axis=1)
        return totals

    def after_line(self, ranks: np.ndarray) -> np.ndarray:
        """The byte place behind the line end of each rank, counted from 1 over the whole data."""
        block, left = np.zeros(len(ranks), np.int64), ranks.copy()
        step = self.size
        while step:
            reached = np.minimum(block + step, self.size)
            ends = self.tree[reached, 0]
            go = (block + step <= self.size) & (ends < left)
            block[go] += step
            left[go] -= ends[go]
            step //= 2
        found = np.cumsum(self._line_ends(self.blocks[block]), axis=1) == left[:, None]
        return block * BLOCK_BYTES + found.argmax(axis=1) + 1


def _slices(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of rows of about ``SLICE_BYTES``: first row, end row, their bytes and row offsets."""
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1]
    values = column.buffers()[2]
    data = np.frombuffer(values, np.uint8) if values else np.zeros(0, np.uint8)
    start = 0
    while start < len(column):
        end = int(np.searchsorted(offsets, offsets[start] + SLICE_BYTES))
        end = min(max(end, start + 1), len(column))
        yield start, end, data[offsets[start] : offsets[end]], offsets[start : end + 1].astype(np.int64) - offsets[start]
        start = end


def _cut(data: np.ndarray, offsets: np.ndarray, draws: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lines per text, its two cuts as byte places, and the code points of prefix and middle.

    ``draws`` holds two whole numbers per text; each modulo the lines plus one is
    the number of lines before a cut.
    """
    index = LineIndex(data)
    starts, ends = offsets[:-1], offsets[1:]
    ended = index.before(offsets)[:, 0]
    n_ends = np.diff(ended)
    lines = n_ends.copy()
    filled = np.flatnonzero(ends > starts)
    lines[filled] += data[ends[filled] - 1] != ord("\n")  # a last line without an end
    units = np.sort(draws % (lines + 1)[:, None], axis=1)
    cuts = np.where(units > 0, ends[:, None], starts[:, None])
    inner = (units > 0) & (units <= n_ends[:, None])
    if inner.any():
        cuts[inner] = index.after_line((ended[:-1, None] + units)[inner])
    points = [index.before(places)[:, 1] for places in (starts, cuts[:, 0], cuts[:, 1])]
    return lines, cuts, np.diff(np.stack(points, axis=1), axis=1)


def move_middle_last(
    documents: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    seed: int = 7,
    moved_percent: int = 100,
    suffix_first_percent: int = 50,
    marks: Sequence[str] = MARKS,
) -> DataFrame:
    """Every document as a fill-in-the-middle text.

    Returns ``doc_id``, ``n`` (its lines), ``form``, ``prefix_chars`` and
    ``middle_chars`` (code points) and ``output``. A text is cut after two drawn
    numbers of lines into prefix, middle and suffix, and put together as prefix,
    suffix, middle (``psm``) or suffix, prefix, middle (``spm``), each part behind
    its mark. It stays ``plain`` if it is empty, holds a mark, or is among those
    that ``moved_percent`` leaves alone; its two lengths are then null.

    All draws come from a hash of ``seed`` and the id, so they are the same in every
    run and for rows that repeat an id; a null id draws as an empty one. A null text
    counts as empty. Other columns are ignored.
    """
    _check_marks(marks)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)

    def draw(i: int) -> Column:
        return F.conv(F.substring("digest", 8 * i + 1, 8), 16, 10).cast("long")

    rows = (
        documents.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
        .withColumn("digest", digest)
        .select(
            F.col("doc_id").cast("long").alias("doc_id"),
            F.coalesce("text", F.lit("")).alias("text"),
            draw(0).alias("first_draw"),
            draw(1).alias("second_draw"),
            (draw(2) % 100 < moved_percent).alias("moves"),
            (draw(3) % 100 < suffix_first_percent).alias("suffix_first"),
        )
    )
    before_prefix, before_suffix, before_middle = (m.encode() for m in marks)

    def rearrange(batches):
        for batch in batches:
            both = np.column_stack([batch.column(c).to_numpy() for c in ("first_draw", "second_draw")])
            moves = batch.column("moves").to_pylist()
            suffix_first = batch.column("suffix_first").to_pylist()
            for start, end, data, offsets in _slices(batch.column("text")):
                lines, cuts, chars = _cut(data, offsets, both[start:end])
                whole = data.tobytes()
                outputs, forms = [], []
                for i, (a, b, (x, y)) in enumerate(zip(offsets.tolist(), offsets[1:].tolist(), cuts.tolist()), start):
                    own = whole[a:b]
                    if not own or not moves[i] or any(m in own for m in (before_prefix, before_suffix, before_middle)):
                        outputs.append(own)
                        forms.append(PLAIN)
                        continue
                    prefix, middle, suffix = before_prefix + whole[a:x], before_middle + whole[x:y], before_suffix + whole[y:b]
                    forms.append(SUFFIX_FIRST if suffix_first[i] else PREFIX_FIRST)
                    outputs.append((suffix + prefix if suffix_first[i] else prefix + suffix) + middle)
                forms = pa.array(forms, pa.string())
                plain = pc.equal(forms, PLAIN)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(start, end - start),
                        pa.array(lines),
                        forms,
                        pc.if_else(plain, None, pa.array(chars[:, 0])),
                        pc.if_else(plain, None, pa.array(chars[:, 1])),
                        pa.array(outputs, pa.binary()).view(pa.string()),
                    ],
                    ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"],
                )

    return rows.mapInArrow(
        rearrange, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"
    )


def _check_marks(marks: Sequence[str]) -> None:
    """Raise unless each mark can be found again wherever it stands."""
    if len(set(marks)) != 3 or not all(marks):
        raise ValueError("three different marks are needed")
    for a in marks:
        for b in marks:
            if (a != b and a in b) or any(a.endswith(b[:n]) for n in range(1, min(len(a), len(b)))):
                raise ValueError(f"marks {a!r} and {b!r} overlap, so texts could not be put back together")


def original_text(output: Column, form: Column, marks: Sequence[str] = MARKS) -> Column:
    """The document that ``move_middle_last`` made ``output`` from."""
    before_prefix, before_suffix, before_middle = marks

    def parts(first: str, second: str) -> tuple[Column, Column, Column]:
        rest = F.substring(output, F.lit(len(first) + 1), F.length(output))
        tail = F.substring_index(rest, second, -1)
        return (
            F.substring_index(rest, second, 1),
            F.substring_index(tail, before_middle, 1),
            F.substring_index(tail, before_middle, -1),
        )

    prefix, suffix, middle = parts(before_prefix, before_suffix)
    late_suffix, late_prefix, late_middle = parts(before_suffix, before_prefix)
    return (
        F.when(form == PREFIX_FIRST, F.concat(prefix, middle, suffix))
        .when(form == SUFFIX_FIRST, F.concat(late_prefix, late_middle, late_suffix))
        .otherwise(output)
    )
