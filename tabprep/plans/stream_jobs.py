"""Streaming jobs over the passenger, application and manifest tables.

Each job streams a table from the folder, runs until everything available
has been processed, and returns the output table read back. Checkpoints and
outputs live in a new work folder per call, under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabprep.session import fresh_work_folder, wide_rows
from tabprep.sources import deliveries
from tabprep.sources.tables import PASSENGER_KEY, PASSENGER_SCHEMA
from tabprep.streaming import ingest

# Size of the files that one batch scores: a long backlog takes more batches, not larger tasks.
SCORING_BATCH_BYTES = 256 * 1024 * 1024


def passenger_stream_dedup_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Register rows streamed in, first copy of each passenger kept, restart-safe."""
    run = fresh_work_folder(spark, "passenger-dedup")
    rows = ingest.stream_table(spark, folder, "passenger_manifest")
    ingest.start_dedup_ingest(rows, PASSENGER_KEY, f"{run}/table", f"{run}/checkpoint")
    return spark.read.schema(PASSENGER_SCHEMA).parquet(f"{run}/table")


PASSENGER_STREAM_DEDUP_INGEST_SQL = "SELECT DISTINCT * FROM passenger_manifest"


def application_daily_intake_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Per-day application counts kept current from the application stream."""
    run = fresh_work_folder(spark, "daily-intake")
    rows = ingest.stream_table(spark, folder, "loan_applications")
    ingest.start_daily_intake(rows, f"{run}/days", f"{run}/checkpoint")
    return ingest.read_daily_intake(spark, f"{run}/days")


APPLICATION_DAILY_INTAKE_STREAM_SQL = """
WITH a AS (SELECT DISTINCT * FROM loan_applications)
SELECT CAST(applied_at AS DATE) AS day, count(*) AS n_applications,
       count(*) FILTER (WHERE ext_score_1 IS NULL OR isnan(ext_score_1)) AS n_missing_ext_score_1,
       avg(credit_amount) AS mean_credit_amount, count(target) AS n_labeled
FROM a GROUP BY 1
"""


@wide_rows
def application_stream_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Each arriving application scored once with the fitted default model."""
    from tabprep.plans.model_jobs import application_model

    model = application_model(spark, folder)
    run = fresh_work_folder(spark, "application-scoring")
    rows = ingest.stream_table(spark, folder, "loan_applications", max_bytes_per_trigger=SCORING_BATCH_BYTES)
    ingest.start_scoring(rows, model, f"{run}/scores", f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/scores").select("application_id", "probability", "prediction")


def manifest_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest lines streamed into the delivery store; redeliveries replace rows."""
    run = fresh_work_folder(spark, "manifest-stream")
    lines = ingest.stream_table(spark, folder, "manifest_lines")
    ingest.start_manifest_ingest(lines, f"{run}/store", f"{run}/checkpoint")
    return deliveries.current_table(spark, f"{run}/store")
