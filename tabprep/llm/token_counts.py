"""Token counts of documents without producing their token ids."""

from __future__ import annotations

import functools

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabprep.llm.batches import text_slices
from tabprep.llm.pieces import Pieces
from tabprep.llm.tokenizer_files import load_tokenizer, read_bytes

SCHEMA = "doc_id long, n_bytes long, n_tokens long, over_limit boolean"


@functools.lru_cache(maxsize=1)
def _piece_counts(content: bytes) -> Pieces:
    tokenizer = load_tokenizer(content)
    return Pieces(lambda piece: len(tokenizer.encode_batch_fast([piece], add_special_tokens=False)[0]))


def token_counts(
    documents: DataFrame,
    tokenizer: str,
    doc_id: str = "doc_id",
    text: str = "text",
    limit: int = 1024,
) -> DataFrame:
    """UTF-8 bytes and tokens of every whole text, and whether it has over ``limit`` tokens.

    ``tokenizer`` is the path of a byte-level ``tokenizers`` JSON file. Each task
    counts the tokens of a distinct pre-token once, joins those counts to the
    pre-token frequencies of each document and sums them, so no ids are made and
    nothing is shuffled. A null text counts as empty (0 bytes, 0 tokens); a null
    id stays null; repeated rows are counted each; other columns are ignored.
    """
    content = read_bytes(tokenizer)

    def count(batches):
        pieces = _piece_counts(content)
        for batch, texts in text_slices(batches):
            tokens = [pieces.total(t) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array([len(t.encode("utf-8")) for t in texts], pa.int64()),
                    pa.array(tokens, pa.int64()),
                    pa.array([n > limit for n in tokens], pa.bool_()),
                ],
                ["doc_id", "n_bytes", "n_tokens", "over_limit"],
            )

    rows = documents.select(
        F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text")
    )
    return rows.mapInArrow(count, SCHEMA)
