"""Manifest parsing against a plain-Python CSV reading, ingest re-runs, and streams."""

from __future__ import annotations

import csv
import os
import re
import tempfile

import duckdb
from pyspark.sql import functions as F

from tabprep.plans import manifest_jobs, stream_jobs
from tabprep.sources import deliveries
from tabprep.sources.csv_text import MISSING_TOKENS
from tabprep.streaming import ingest

from conftest import data_root
from oracle import assert_rows_match

INT_FIELDS = {"PassengerId", "Survived", "Pclass", "SibSp", "Parch"}
FLOAT_FIELDS = {"Age", "Fare"}
OUT = ["PassengerId", "Survived", "Pclass", "Name", "Sex", "Age", "SibSp", "Parch", "Ticket", "Fare", "Cabin", "Embarked"]
STRICT = re.compile(r'^(?:"(?:[^"]|"")*"|[^,"]*)(?:,(?:"(?:[^"]|"")*"|[^,"]*))*$')


def _python_parse(folder: str):
    """A plain-Python reading of the latest deliveries with the csv module, to compare against."""
    con = duckdb.connect()
    rows = con.execute(
        f"SELECT file_name, line_no, line, delivered_at FROM '{folder}/manifest_lines.parquet'"
    ).fetchall()
    latest = {}
    for f, _, _, d in rows:
        latest[f] = max(latest.get(f, d), d)
    by_file = {}
    for f, n, line, d in rows:
        if d == latest[f]:
            by_file.setdefault(f, {})[n] = line
    valid, checks = [], []
    for f, lines in by_file.items():
        header = next(csv.reader([lines[1].rstrip("\r").lstrip("﻿")]))
        for n, line in lines.items():
            text = line[:-1] if line.endswith("\r") else line
            if n == 1 or text == "":
                continue
            if not STRICT.match(text):
                checks.append((f, n, False, "unclosed_quote"))
                continue
            fields = next(csv.reader([text]))
            if len(fields) != len(header):
                checks.append((f, n, False, "field_count"))
                continue
            rec = {h: (None if v in MISSING_TOKENS else v) for h, v in zip(header, fields)}
            try:
                typed = []
                for name in OUT:
                    v = rec.get(name)
                    if v is not None and name in INT_FIELDS:
                        if not re.fullmatch(r"\s*[+-]?[0-9]+\s*", v):
                            raise ValueError
                        v = int(v)
                    elif v is not None and name in FLOAT_FIELDS:
                        if not re.fullmatch(r"\s*[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\s*", v):
                            raise ValueError
                        v = float(v)
                    typed.append(v)
            except ValueError:
                checks.append((f, n, False, "bad_number"))
                continue
            checks.append((f, n, True, None))
            valid.append((f, n, *typed))
    return valid, checks


def test_ingest_and_validation_match_python_reading(spark):
    folder = os.path.join(data_root(), "sf0.01")
    expected_rows, expected_checks = _python_parse(folder)
    got = manifest_jobs.manifest_csv_ingest(spark, folder)
    assert_rows_match([tuple(r) for r in got.collect()], expected_rows)
    checks = manifest_jobs.manifest_line_validation(spark, folder)
    assert_rows_match([tuple(r) for r in checks.collect()], expected_checks)
    assert any(not c[2] for c in expected_checks)


def test_rerun_loads_nothing_twice_and_redelivery_replaces(spark):
    folder = os.path.join(data_root(), "sf0.01")
    lines = spark.read.parquet(f"{folder}/manifest_lines.parquet")
    store = tempfile.mkdtemp(prefix="tabprep-store-")
    one_file = lines.select("file_name").distinct().orderBy("file_name").first()[0]
    first = lines.where(F.col("file_name") != one_file)
    assert deliveries.ingest(spark, first, store) == 0
    n_first = deliveries.current_table(spark, store).count()
    assert deliveries.ingest(spark, first, store) is None
    assert deliveries.ingest(spark, lines, store) == 1
    table = deliveries.current_table(spark, store)
    assert table.count() > n_first
    assert table.count() == table.select("file_name", "line_no").distinct().count()
    # A later delivery of one file, cut to its header and first data line, replaces it.
    later = (
        lines.where((F.col("file_name") == one_file) & (F.col("line_no") <= 2))
        .withColumn("delivered_at", F.col("delivered_at") + F.expr("INTERVAL 1 DAY"))
    )
    assert deliveries.ingest(spark, later, store) == 2
    table = deliveries.current_table(spark, store)
    assert table.where(F.col("file_name") == one_file).count() <= 1
    assert deliveries.current_quarantine(spark, store).where(F.col("file_name") == one_file).count() <= 1


def test_ingest_after_a_stopped_run_counts_rows_once(spark):
    folder = os.path.join(data_root(), "sf0.001")
    lines = spark.read.parquet(f"{folder}/manifest_lines.parquet")
    store = tempfile.mkdtemp(prefix="tabprep-stopped-")
    parsed = deliveries.classify(deliveries.delivery_lines(lines))
    # A run that stopped after writing its rows, before its ledger part.
    deliveries.typed_rows(parsed).write.parquet(f"{store}/typed/batch=0")
    assert deliveries.ingest(spark, lines, store) == 0
    table = deliveries.current_table(spark, store)
    assert table.count() == deliveries.typed_rows(parsed).count()
    assert table.count() == table.select("file_name", "line_no").distinct().count()


def test_dedup_stream_restart_keeps_each_passenger_once(spark):
    folder = os.path.join(data_root(), "sf0.001")
    source = tempfile.mkdtemp(prefix="tabprep-src-")
    run = tempfile.mkdtemp(prefix="tabprep-run-")
    table = spark.read.parquet(f"{folder}/passenger_manifest.parquet")
    schema = table.schema
    halves = table.randomSplit([0.5, 0.5], seed=3)
    halves[0].write.parquet(f"{source}/part=0")
    rows = spark.readStream.schema(schema).parquet(f"{source}/*")
    ingest.start_dedup_ingest(rows, "passenger_id", f"{run}/table", f"{run}/ck")
    halves[1].write.parquet(f"{source}/part=1")
    halves[0].write.parquet(f"{source}/part=2")
    rows = spark.readStream.schema(schema).parquet(f"{source}/*")
    ingest.start_dedup_ingest(rows, "passenger_id", f"{run}/table", f"{run}/ck")
    out = spark.read.schema(schema).parquet(f"{run}/table")
    assert out.count() == table.select("passenger_id").distinct().count()
    assert out.count() == out.select("passenger_id").distinct().count()


def test_scoring_stream_restart_scores_each_application_once(spark):
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import RandomForestClassifier
    from pyspark.ml.feature import VectorAssembler

    folder = os.path.join(data_root(), "sf0.001")
    table = spark.read.parquet(f"{folder}/loan_applications.parquet")
    labeled = table.where(F.col("target").isNotNull())
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=["credit_amount", "days_birth"], outputCol="features"),
            RandomForestClassifier(labelCol="target", numTrees=5, maxDepth=3, seed=1),
        ]
    ).fit(labeled)
    source = tempfile.mkdtemp(prefix="tabprep-apps-")
    run = tempfile.mkdtemp(prefix="tabprep-score-")
    first, second = table.randomSplit([0.5, 0.5], seed=5)
    first.write.parquet(f"{source}/part=0")
    rows = spark.readStream.schema(table.schema).parquet(f"{source}/*")
    ingest.start_scoring(rows, model, f"{run}/scores", f"{run}/ck")
    second.write.parquet(f"{source}/part=1")
    table.write.parquet(f"{source}/part=2")  # every application arrives again
    rows = spark.readStream.schema(table.schema).parquet(f"{source}/*")
    ingest.start_scoring(rows, model, f"{run}/scores", f"{run}/ck")
    scores = spark.read.parquet(f"{run}/scores")
    assert scores.count() == table.select("application_id").distinct().count()
    assert scores.count() == scores.select("application_id").distinct().count()
    assert scores.where((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0


def test_daily_intake_matches_batch_counts(spark):
    folder = os.path.join(data_root(), "sf0.01")
    got = stream_jobs.application_daily_intake_stream(spark, folder)
    con = duckdb.connect()
    expected = con.execute(
        f"""
        WITH a AS (SELECT DISTINCT * FROM '{folder}/loan_applications.parquet')
        SELECT CAST(applied_at AS DATE) AS day, count(*) AS n_applications,
               count(*) FILTER (WHERE ext_score_1 IS NULL OR isnan(ext_score_1)) AS n_missing_ext_score_1,
               avg(credit_amount) AS mean_credit_amount, count(target) AS n_labeled
        FROM a GROUP BY 1"""
    ).fetchall()
    assert_rows_match([tuple(r) for r in got.collect()], expected)


def test_daily_intake_restart_in_arrival_order(spark):
    folder = os.path.join(data_root(), "sf0.01")
    table = spark.read.parquet(f"{folder}/loan_applications.parquet")
    micros = F.unix_micros(F.col("received_at").cast("timestamp"))
    cut = table.select(F.percentile(micros, 0.5)).first()[0]
    early = table.where(micros <= cut)
    late = table.where(micros > cut)
    source = tempfile.mkdtemp(prefix="tabprep-intake-src-")
    run = tempfile.mkdtemp(prefix="tabprep-intake-")
    early.write.parquet(f"{source}/part=0")
    ingest.start_daily_intake(spark.readStream.schema(table.schema).parquet(f"{source}/*"), f"{run}/days", f"{run}/ck")
    late.write.parquet(f"{source}/part=1")
    ingest.start_daily_intake(spark.readStream.schema(table.schema).parquet(f"{source}/*"), f"{run}/days", f"{run}/ck")
    got = ingest.read_daily_intake(spark, f"{run}/days")
    con = duckdb.connect()
    expected = con.execute(
        f"""
        WITH a AS (SELECT DISTINCT * FROM '{folder}/loan_applications.parquet')
        SELECT CAST(applied_at AS DATE) AS day, count(*) AS n_applications,
               count(*) FILTER (WHERE ext_score_1 IS NULL OR isnan(ext_score_1)) AS n_missing_ext_score_1,
               avg(credit_amount) AS mean_credit_amount, count(target) AS n_labeled
        FROM a GROUP BY 1"""
    ).fetchall()
    assert_rows_match([tuple(r) for r in got.collect()], expected)


def test_stream_ingest_equals_batch_ingest(spark):
    folder = os.path.join(data_root(), "sf0.1")
    batch = manifest_jobs.manifest_csv_ingest(spark, folder)
    streamed = stream_jobs.manifest_stream_ingest(spark, folder)
    assert batch.exceptAll(streamed).count() == 0 and streamed.exceptAll(batch).count() == 0
