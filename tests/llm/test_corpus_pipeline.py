"""The stages from raw documents to token ids."""

from __future__ import annotations

import os
import sys

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

import corpus_pipeline

from tabprep.llm import jobs
from tabprep.llm.batches import stored


def test_positions_of_the_encoded_documents_follow_the_mix(spark):
    rows = [(i, f"text {i} " * (i % 90 + 1), "abc"[i % 3], 20_000 + i) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long")
    mixed = corpus_pipeline.mix_sources(docs).select("document.doc_id", "slot")
    slot_of = {r.doc_id: r.slot for r in mixed.collect()}
    laid_out = stored(corpus_pipeline.order_by_mix(spark, docs, ""), "laid-out")
    encoded = corpus_pipeline.encode(spark, laid_out, "").orderBy("position").collect()
    assert [r.position for r in encoded] == list(range(600))
    slots = [slot_of[r.doc_id] for r in encoded]
    assert slots == sorted(slots) and len(set(slots)) > 50


def test_mixed_documents_are_laid_out(spark, sf_small):
    found = jobs.mixed_documents(spark, sf_small).orderBy("position").collect()
    assert [r.position for r in found] == list(range(len(found)))
    assert [r.slot for r in found] == sorted(r.slot for r in found)
    ids = [r.doc_id for r in spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id").collect()]
    assert sorted(r.doc_id for r in found) == sorted(ids)


def test_one_row_of_each_class_stays(spark):
    one, two, three = (" ".join(f"{w}{i}" for i in range(30)) for w in ("river", "stone", "cloud"))
    rows = [
        (7, one), (7, one), (3, one + " more"),  # a row delivered twice and a near copy
        (5, two), (5, one), (5, three),  # one id, three texts
        (None, two), (None, "null ids " + three[::-1]), (None, "null ids " + three[::-1]),
        (8, ""), (8, ""), (9, ""), (10, None),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.keep_one_of_each_class(spark, docs, "")
    assert kept.columns == docs.columns
    expected = [
        (3, one + " more"), (5, two), (5, three), (None, "null ids " + three[::-1]), (8, ""), (9, ""), (10, None)
    ]
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(map(str, expected))


def test_columns_with_the_stages_own_names_pass_unchanged(spark):
    names = ["row_key", "position", "slot", "block", "in_balance", "place", "rank", "size", "class_id", "n_links"]
    rows = [(i, f"a text of its own, number {i} {i * 7}", "ab"[i % 2], 30, *[i * 10 + k for k in range(len(names))]) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long, " + ", ".join(f"{n} long" for n in names))
    kept = stored(corpus_pipeline.keep_one_of_each_class(spark, docs, ""), "kept")
    masked = stored(corpus_pipeline.mask_secrets(spark, kept, ""), "masked")
    mixed = stored(corpus_pipeline.order_by_mix(spark, masked, ""), "mixed")
    assert mixed.columns == docs.columns and sorted(map(tuple, mixed.collect())) == sorted(rows)
    encoded = corpus_pipeline.encode(spark, mixed, "").collect()
    assert sorted(r.position for r in encoded) == list(range(40))
