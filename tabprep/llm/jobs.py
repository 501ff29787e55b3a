"""The operators applied to the text and vector tables of a folder.

Each job is a function of ``(spark, folder)`` that reads
``<folder>/<table>.parquet`` as a whole and returns one row per document, page
or vector. Vocabulary files are taken from the folder ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.llm.batches import free_name, stored
from tabprep.llm.byte_bpe import encode_documents, round_trip_digests
from tabprep.llm.fill_middle import move_middle_last, original_text
from tabprep.llm.main_text import extract_main_text
from tabprep.llm.mixing import in_mixed_order, mix_sources, with_positions
from tabprep.llm.near_vectors import near_duplicates
from tabprep.llm.quality import fit_quality, score_quality
from tabprep.llm.quality_rules import fit_rules, measure_texts, passes_base
from tabprep.llm.secret_tags import find_secrets, fit_tagger
from tabprep.llm.similar_texts import similar_documents
from tabprep.llm.token_counts import token_counts
from tabprep.llm.token_files import id_checksums, read_token_files, write_token_files
from tabprep.llm.tokenizer_files import tokenizer_path
from tabprep.llm.top_scores import top_scores
from tabprep.llm.vector_codes import codebook_digest, compress_vectors, with_label_errors
from tabprep.session import fresh_work_folder
from tabprep.sources.tables import read_table

JSON_VOCABULARY = "byte_bpe_50k.json"
RANK_VOCABULARY = "byte_bpe_50k.tiktoken"
END_ID = 2
GOOD_SCORE = 0.3
# One in this many labelled documents is kept from training, to measure on.
HELD_OUT_FOLDS = 5


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from training: by the CRC-32 of its id as text."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % HELD_OUT_FOLDS == 0


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: matches of each credential pattern, their digest, and all spans found."""
    documents = read_table(spark, folder, "documents")
    found = find_secrets(documents, fit_tagger(documents))
    patterns = F.filter("spans", lambda s: s["kind"] != "tagged")

    def count(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def joined(spans):
        return F.concat_ws(
            ",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
        )

    return found.select(
        "doc_id",
        count("assign"),
        count("access"),
        count("hex"),
        F.sha2(joined(patterns), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
    )


def main_text_of_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return extract_main_text(read_table(spark, folder, "pages"))


def token_file_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids as ORC files, read them back and return each document's checksum."""
    path = fresh_work_folder(spark, "llm", "token-files")
    write_token_files(
        read_table(spark, folder, "documents"), path, tokenizer_path(JSON_VOCABULARY), END_ID
    )
    return id_checksums(read_token_files(spark, path))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1024 tokens."""
    return token_counts(read_table(spark, folder, "documents"), tokenizer_path(JSON_VOCABULARY))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score and decision for every document, learnt from the labels that are not held out."""
    documents = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").where(~held_out())
    scored = score_quality(documents, fit_quality(documents, labels))
    return scored.select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"),
    )


def best_vector_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches among all vectors for every fiftieth one."""
    return top_scores(read_table(spark, folder, "embeddings"), "vec_id % 50 = 0", k=5)


def similar_document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """For every document its class of near copies and the number of documents linked to it."""
    return similar_documents(read_table(spark, folder, "documents"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """For every vector its links to others of the same label, its component and whether it stays."""
    return near_duplicates(read_table(spark, folder, "embeddings"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Lay all documents out in a mix that weighs sources by the square root of their volume.

    Returns every document's place, read from the files written.
    """
    documents = read_table(spark, folder, "documents")
    place, position = free_name(documents, "place"), free_name(documents, "position")
    laid_out = with_positions(stored(in_mixed_order(mix_sources(documents), place), "mixed-documents"), position)
    return laid_out.select(
        "doc_id",
        "source",
        "n_chars",
        *[F.col(f"{place}.{c}") for c in ("block", "slot", "in_balance")],
        F.col(position).alias("position"),
    )


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document with byte-level BPE, decode it again and return digests of both."""
    ranks = tokenizer_path(RANK_VOCABULARY)
    return round_trip_digests(encode_documents(read_table(spark, folder, "documents"), ranks), ranks)


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's 16-byte code, its error, that of all vectors of its label, and the codebooks' digest."""
    coded, codebooks = compress_vectors(read_table(spark, folder, "embeddings"))
    return with_label_errors(coded).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(codebook_digest(codebooks)).alias("codebooks_sha256"),
    )


def documents_by_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's statistics, and whether fixed and learnt quality rules keep it.

    The rules are learnt from the labels that are not held out.
    """
    documents = read_table(spark, folder, "documents")
    rules = fit_rules(documents, read_table(spark, folder, "labels").where(~held_out()))
    return measure_texts(documents).select(
        "*", (~passes_base()).alias("base_failed"), (passes_base() & rules.keeps()).alias("kept")
    )


def fill_middle_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Turn every document into a fill-in-the-middle text and back; returns digests of both texts."""
    moved = move_middle_last(read_table(spark, folder, "documents"))
    return moved.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(original_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
