"""Token ids of a corpus as ORC files in document order.

Each file holds documents in ascending id order as rows of (doc_id, part,
ids_before, n_tokens, ids). ORC stores the ids in stripes with integer
run-length encoding; row indexes and a Bloom filter on ``doc_id`` let a reader
skip stripes and row groups, and stripes are read in parallel.
"""

from __future__ import annotations

import functools
import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabprep.llm.batches import text_slices
from tabprep.llm.pieces import Pieces
from tabprep.llm.tokenizer_files import load_tokenizer, read_bytes

FILE_SCHEMA = "doc_id long, part int, ids_before long, n_tokens long, ids array<int>"
ORC_OPTIONS = {
    "orc.create.index": "true",
    "orc.row.index.stride": "1000",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
}


@functools.lru_cache(maxsize=1)
def _piece_ids(content: bytes) -> Pieces:
    tokenizer = load_tokenizer(content)
    return Pieces(
        lambda piece: np.array(
            tokenizer.encode_batch_fast([piece], add_special_tokens=False)[0].ids, "<i4"
        ).tobytes()
    )


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer: str,
    end_id: int,
    doc_id: str = "doc_id",
    text: str = "text",
) -> None:
    """Encode every whole text, append ``end_id`` and write the ids to ``path`` in id order.

    ``tokenizer`` is the path of a byte-level ``tokenizers`` JSON file. Texts are
    range-partitioned by id before they are encoded, so part files follow each
    other in id order. A null text is empty and becomes the end id alone; a null
    doc_id sorts first; rows that repeat an id are kept, in the order of their
    texts' hashes; other columns are ignored.
    """
    content = read_bytes(tokenizer)
    end = np.array([end_id], "<i4").tobytes()

    def encode(batches):
        pieces = _piece_ids(content)
        part, before = TaskContext.get().partitionId(), 0
        for batch, texts in text_slices(batches):
            ids = [b"".join(pieces.values(t)) + end for t in texts]
            lengths = np.array([len(x) // 4 for x in ids], np.int64)
            ends = np.cumsum(lengths)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(np.full(len(ids), part, np.int32)),
                    pa.array(before + ends - lengths),
                    pa.array(lengths),
                    pa.ListArray.from_arrays(
                        pa.array(np.concatenate([[0], ends]).astype(np.int32)),
                        pa.array(np.frombuffer(b"".join(ids), "<i4")),
                    ),
                ],
                ["doc_id", "part", "ids_before", "n_tokens", "ids"],
            )
            before += int(ends[-1])

    rows = documents.select(
        F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text")
    )
    order = [F.col("doc_id"), F.xxhash64("text")]
    (
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .mapInArrow(encode, FILE_SCHEMA)
        .write.options(**ORC_OPTIONS)
        .orc(path)
    )


def read_token_files(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """The documents of the files with ``start``, the number of ids of all documents before each.

    With ``doc_ids`` only those documents are read: the files' statistics and
    Bloom filters skip the stripes that hold none of them.
    """
    files = spark.read.schema(FILE_SCHEMA).orc(path)
    # One row per part file.
    totals = files.groupBy("part").agg(F.sum("n_tokens").alias("part_tokens"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(
        "part", F.coalesce(F.sum("part_tokens").over(before), F.lit(0)).alias("part_start")
    )
    if doc_ids is not None:
        files = files.where(F.col("doc_id").isin(doc_ids))
    return files.join(F.broadcast(starts), "part").select(
        "doc_id", (F.col("part_start") + F.col("ids_before")).alias("start"), "n_tokens", "ids"
    )


def id_checksums(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and the CRC-32 of the ids as little-endian 32-bit integers."""

    def checksum(batches):
        for batch in batches:
            ids = batch.column("ids")
            flat = ids.values.to_numpy().astype("<i4", copy=False)
            edges = ids.offsets.to_numpy().tolist()
            sums = [zlib.crc32(flat[a:b]) for a, b in zip(edges, edges[1:])]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "start", "n_tokens")), pa.array(sums, pa.int64())],
                ["doc_id", "start", "n_tokens", "ids_crc32"],
            )

    return documents.select("doc_id", "start", "n_tokens", "ids").mapInArrow(
        checksum, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )
