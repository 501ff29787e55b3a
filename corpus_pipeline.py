"""From raw documents to token ids: filter, remove near copies, mask secrets, mix, encode.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, folder)`` and
returns a DataFrame; all but the last keep the columns of ``documents``.
``run`` writes every step's rows to the shared work folder and reads them back,
so a step never repeats the ones before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.llm.batches import free_name, stored
from tabprep.llm.byte_bpe import encode_documents
from tabprep.llm.jobs import GOOD_SCORE, RANK_VOCABULARY
from tabprep.llm.mixing import in_mixed_order, mix_sources, with_positions
from tabprep.llm.quality import fit_quality, keep_good
from tabprep.llm.secret_tags import fit_tagger, redact_secrets
from tabprep.llm.similar_texts import similar_documents
from tabprep.llm.tokenizer_files import tokenizer_path
from tabprep.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality model, learnt from the folder's labels, rejects."""
    model = fit_quality(docs, read_table(spark, folder, "labels"))
    return keep_good(docs, model, GOOD_SCORE)


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of every class of near copies: that with the smallest id, null ids last.

    Rows are told apart by a key of their own, as ids may repeat or be null. Rows
    without near copies, such as those without words, go only if both their id
    and their text repeat.
    """
    # Written once, so that a row has the same key wherever it is read.
    row_key = free_name(docs, "row_key")
    keyed = stored(docs.withColumn(row_key, F.monotonically_increasing_id()), "keyed-documents")
    classes = similar_documents(keyed, doc_id=row_key).withColumnRenamed("doc_id", row_key)
    alone = F.col("n_links") == 0
    kept = (
        keyed.select(row_key, "doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("digest"))
        .join(classes, row_key)
        .groupBy(
            F.when(~alone, F.col("class_id")).alias("class"),
            F.when(alone, F.col("doc_id")).alias("id"),
            F.when(alone, F.col("digest")).alias("digest"),
        )
        .agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", row_key)).alias("first"))
        .select(f"first.{row_key}")
    )
    return keyed.join(kept, row_key, "left_semi").select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials in the texts by a mask."""
    return redact_secrets(docs, fit_tagger(docs))


def order_by_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put the documents in an order that interleaves the sources at their target weights."""
    return in_mixed_order(mix_sources(docs))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' token ids, each with its ``position`` in the mix, whose files ``docs`` reads."""
    position = free_name(docs, "position")
    encoded = encode_documents(with_positions(docs, position), tokenizer_path(RANK_VOCABULARY), position=position)
    return encoded.withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("quality", keep_good_documents),
    ("near copies", keep_one_of_each_class),
    ("secrets", mask_secrets),
    ("mixing", order_by_mix),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages applied to the folder's documents: ``doc_id``, ``position``, ``ids`` and ``n_tokens``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
