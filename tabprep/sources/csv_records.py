"""The records of CSV files whose quoted fields may hold line breaks.

A line break ends a record only outside quotes, which a task that starts in the
middle of a file cannot see. So each task first packs its lines into chunks and
counts their quotes. The running count over a file's chunks then tells every chunk
whether it starts inside quotes, and the chunks are cut into records independently.
Only records that cross from one chunk to the next are put together afterwards. A
file of any length is thus read by as many tasks as Spark gives it splits.
"""

from __future__ import annotations

import codecs
from collections.abc import Iterator, Mapping
from functools import reduce
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabprep.session import fresh_work_folder

CHUNK_BYTES = 256 * 1024
# Chunks are long rows: small row groups keep few of them in memory at a time.
ROW_GROUP_BYTES = 32 * 1024 * 1024

CHUNK_SCHEMA = "file string, block long, seq int, text string, quotes long, header string"
PLACE = ["file", "block", "seq"]
BYTE_ORDER_MARK = "\ufeff"


def _records(lines: list[str], inside: bool) -> Iterator[tuple[str, bool]]:
    """Records of consecutive lines, and whether each ends there; only the last may not.

    ``inside`` says that the first line starts inside quotes.
    """
    start = 0
    for i, line in enumerate(lines):
        if line.count('"') % 2:
            inside = not inside
        if not inside:
            yield (line if i == start else "\n".join(lines[start : i + 1])), True
            start = i + 1
    if start < len(lines):
        yield "\n".join(lines[start:]), False


def _blank(record: str) -> bool:
    return record in ("", "\r")


class _Packer:
    """Turns a split's text, handed over in order, into chunk rows."""

    def __init__(self):
        self.place, self.seq, self.header = None, 0, None

    def rows(self, file: str, block: int, text: str) -> Iterator[tuple]:
        if self.place != (file, block):
            self.place, self.seq, self.header = (file, block), 0, None
        if block == 0 and self.header is None:
            # The first record that is not blank names the fields; it is no data.
            text = text.removeprefix(BYTE_ORDER_MARK) if self.seq == 0 else text
            at = 0
            for record, _ in _records(text.split("\n")[:-1], False):
                at += len(record) + 1
                if not _blank(record):
                    self.header = record
                    break
            text = text[at:]
        yield file, block, self.seq, text, text.count('"'), self.header
        self.seq += 1


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.string(), pa.int64(), pa.int32(), pa.string(), pa.int64(), pa.string()]
    names = ["file", "block", "seq", "text", "quotes", "header"]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)


def _chunks_of_splits(spark: SparkSession, path: str, encoding: str) -> DataFrame:
    """Chunks of files in an encoding whose quotes and line feeds are single bytes."""
    lines = (
        spark.read.option("lineSep", "\n")
        .option("recursiveFileLookup", True)
        .text(path)
        .select(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("block"),
            F.col("value").cast("binary").alias("line"),
        )
    )

    def pack(batches):
        packer, held, size, place = _Packer(), [], 0, None

        def flush():
            text = (b"\n".join(held) + b"\n").decode(encoding, "replace")
            return _batch(list(packer.rows(*place, text)))

        for batch in batches:
            if not batch.num_rows:
                continue
            files = batch.column("file").dictionary_encode()
            names, codes = files.dictionary.to_pylist(), files.indices.to_numpy()
            blocks = batch.column("block").to_numpy()
            changes = np.flatnonzero((np.diff(codes) != 0) | (np.diff(blocks) != 0)) + 1
            edges = [0, *changes.tolist(), batch.num_rows]
            for a, b in zip(edges, edges[1:]):
                now = unquote(names[codes[a]]), int(blocks[a])
                if held and now != place:
                    yield flush()
                    held, size = [], 0
                place = now
                for line in batch.column("line").slice(a, b - a).to_pylist():
                    held.append(line)
                    size += len(line) + 1
                    if size >= CHUNK_BYTES:
                        yield flush()
                        held, size = [], 0
        if held:
            yield flush()

    return lines.mapInArrow(pack, CHUNK_SCHEMA)


def _chunks_of_files(spark: SparkSession, path: str, encoding: str) -> DataFrame:
    """Chunks of files whose characters take two bytes or more; each file is decoded by one task."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(path)
        .select(F.col("_metadata.file_path").alias("file"), "content")
    )

    def pack(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                data = batch.column("content")[i].as_py()
                marked = data[:4].startswith((codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE, codecs.BOM_UTF32_BE))
                # Without a mark the high byte comes first, as the standard says.
                text = data.decode(encoding if marked or encoding[-2:].lower() in ("le", "be") else encoding + "-be", "replace")
                if text and not text.endswith("\n"):
                    text += "\n"
                packer, start = _Packer(), 0
                while start < len(text):
                    end = text.find("\n", start + CHUNK_BYTES) + 1 or len(text)
                    yield _batch(list(packer.rows(unquote(batch.column("file")[i].as_py()), 0, text[start:end])))
                    start = end

    return files.mapInArrow(pack, CHUNK_SCHEMA)


def csv_records(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """``file``, ``header`` and ``record`` for every record of CSV files.

    ``paths`` gives the encoding of the files under each path. The header is the
    file's first record, without a byte-order mark; it and blank lines are no
    records. Records keep their line breaks, quotes and a trailing carriage return.
    Bytes that the encoding does not know become replacement characters. A file
    whose quotes do not pair up is cut at every line break, so that a stray quote
    spoils its own record and not the rest of the file. The chunks are written once
    to the session's work folder.
    """

    def packed(path: str, encoding: str) -> DataFrame:
        wide = codecs.lookup(encoding).name.startswith(("utf-16", "utf-32"))
        return (_chunks_of_files if wide else _chunks_of_splits)(spark, path, encoding)

    out = fresh_work_folder(spark, "csv-chunks")
    every = reduce(DataFrame.unionByName, [packed(path, encoding) for path, encoding in paths.items()])
    every.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(out)
    chunks = spark.read.schema(every.schema).parquet(out)

    whole_file = Window.partitionBy("file")
    in_order = whole_file.orderBy("block", "seq")
    before = F.coalesce(F.sum("quotes").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    paired = F.sum("quotes").over(whole_file) % 2 == 0
    # One row per chunk, without its text; most chunks need none of what is kept here.
    states = (
        chunks.select(*PLACE, "quotes", "header")
        .select(
            *PLACE,
            (paired & (before % 2 == 1)).alias("inside"),
            (paired & ((before + F.col("quotes")) % 2 == 1)).alias("stays_open"),
            (~paired).alias("by_line"),
            F.first("header", ignorenulls=True).over(in_order).alias("file_header"),
        )
        .where("inside or stays_open or by_line or block > 0")
    )

    def cut(whole: bool):
        """Complete records of each chunk, or else the pieces of records that cross its edges."""

        def run(batches):
            for batch in batches:
                inside, by_line = (batch.column(c).to_pylist() for c in ("inside", "by_line"))
                for i in range(batch.num_rows):
                    lines = batch.column("text")[i].as_py().split("\n")[:-1]
                    found = [(x, True) for x in lines] if by_line[i] else list(_records(lines, inside[i]))
                    first = 1 if inside[i] else 0
                    pieces = [(k >= first, ends, x) for k, (x, ends) in enumerate(found)]
                    if whole:
                        values = [x for begins, ends, x in pieces if begins and ends and not _blank(x)]
                    else:
                        values = [{"begins": b, "text": x} for b, e, x in pieces if not (b and e)]
                    kind = pa.string() if whole else pa.struct([("begins", pa.bool_()), ("text", pa.string())])
                    yield pa.RecordBatch.from_arrays(
                        [*[batch.column(c).slice(i, 1) for c in ("file", "header", "block", "seq")], pa.array([values], pa.list_(kind))],
                        ["file", "header", "block", "seq", "parts"],
                    )

        return run

    def with_states(how: str, kept: DataFrame) -> DataFrame:
        return chunks.join(kept, PLACE, how).select(
            *PLACE,
            "text",
            F.coalesce("header", "file_header").alias("header"),
            F.coalesce("inside", F.lit(False)).alias("inside"),
            F.coalesce("by_line", F.lit(False)).alias("by_line"),
        )

    place = "file string, header string, block long, seq int"
    complete = with_states("left", states).mapInArrow(cut(True), f"{place}, parts array<string>")
    crossing = with_states("inner", states.where("inside or stays_open")).mapInArrow(
        cut(False), f"{place}, parts array<struct<begins:boolean,text:string>>"
    )
    pieces = crossing.select("file", "header", "block", "seq", F.posexplode("parts").alias("part", "piece"))
    number = F.count_if("piece.begins").over(whole_file.orderBy("block", "seq", "part"))
    joined = (
        pieces.withColumn("number", number)
        .groupBy("file", "header", "number")
        .agg(F.array_sort(F.collect_list(F.struct("block", "seq", "part", "piece.text"))).alias("pieces"))
        .select("file", "header", F.array_join("pieces.text", "\n").alias("record"))
    )
    return complete.select("file", "header", F.explode("parts").alias("record")).unionByName(joined)
