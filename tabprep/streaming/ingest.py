"""Incremental jobs with Structured Streaming.

Every job reads a table as a stream, keeps its progress in a checkpoint
folder and writes to an output folder, so a stopped job restarts where it
left off without losing or repeating rows. Sinks are either Spark's file
sink (exactly-once through its own log) or ``foreachBatch`` writers that
overwrite a folder named after the batch id, so a batch replayed after a
failure replaces its own earlier attempt.

Run with ``trigger(availableNow=True)`` to process what has arrived and stop,
or with a processing-time trigger to keep running.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from tabprep.sources import deliveries
from tabprep.sources.tables import table_path


def stream_table(
    spark: SparkSession,
    folder: str,
    name: str,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """The Parquet table ``<folder>/<name>.parquet`` as a streaming source.

    New files matching the path are picked up as they appear. The schema is
    taken from the files present now, as a streaming source needs it fixed.
    A batch takes all new files unless one of the two limits is given; it always
    takes whole files, and at least one.
    """
    path = table_path(folder, name)
    schema = spark.read.parquet(path).schema
    # A glob keeps a single-file table readable as a stream source.
    pattern = path[:-1] + "[t]" if path.endswith("t") else path
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    return reader.parquet(pattern)


def with_event_time(rows: DataFrame, column: str, late_limit: str) -> DataFrame:
    """Adds ``__event_time`` (the column as a session-zone timestamp) with a watermark.

    Watermarks need ``timestamp``; the tables store ``timestamp_ntz``.
    """
    return rows.withColumn("__event_time", F.col(column).cast("timestamp")).withWatermark(
        "__event_time", late_limit
    )


def _finish(query: StreamingQuery, wait: bool) -> StreamingQuery:
    if wait:
        query.awaitTermination()
        error = query.exception()
        if error is not None:
            raise RuntimeError(f"streaming query failed: {error}")
    return query


# ---------------------------------------------------------------------------
# Deduplicated passenger register


def start_dedup_ingest(
    rows: DataFrame,
    key: str,
    output: str,
    checkpoint: str,
    available_now: bool = True,
    wait: bool = True,
) -> StreamingQuery:
    """Append the first copy of each key to a Parquet folder.

    State holds every key seen, with no watermark, so a copy arriving however
    late is still recognised and dropped, and a first arrival is never
    dropped for being late. The state store is sharded by key across tasks.
    """
    deduped = rows.dropDuplicates([key])
    writer = (
        deduped.writeStream.format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return _finish(writer.start(), wait and available_now)


# ---------------------------------------------------------------------------
# Daily intake counts


def daily_intake(rows: DataFrame, late_limit: str = "45 days") -> DataFrame:
    """Per calendar day of ``applied_at``: applications, missing scores, mean credit, labeled.

    Copies of an application share ``applied_at``, so keying the duplicate
    check on (application_id, applied_at) lets the watermark expire its state.
    """
    once = with_event_time(rows, "applied_at", late_limit).dropDuplicates(["application_id", "__event_time"])
    return once.groupBy(F.to_date("applied_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_applications"),
        F.count_if(F.col("ext_score_1").isNull() | F.isnan("ext_score_1")).cast("long").alias("n_missing_ext_score_1"),
        F.avg("credit_amount").alias("mean_credit_amount"),
        F.count("target").alias("n_labeled"),
    )


def start_daily_intake(
    rows: DataFrame, output: str, checkpoint: str, available_now: bool = True, wait: bool = True
) -> StreamingQuery:
    """Keep per-day rows current: each batch writes the days it changed.

    Updated day rows go to ``<output>/batch=N``; the current table keeps, per
    day, the row of the latest batch (``read_daily_intake``).
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output}/batch={batch_id}")

    writer = (
        daily_intake(rows).writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return _finish(writer.start(), wait and available_now)


def read_daily_intake(spark: SparkSession, output: str) -> DataFrame:
    """The current per-day rows: for each day, its row from the latest batch."""
    updates = spark.read.parquet(output)
    latest = updates.groupBy("day").agg(F.max("batch").alias("batch"))
    return updates.join(latest, ["day", "batch"]).select(
        "day", "n_applications", "n_missing_ext_score_1", "mean_credit_amount", "n_labeled"
    )


# ---------------------------------------------------------------------------
# Scoring arriving applications


def start_scoring(
    rows: DataFrame,
    model: PipelineModel,
    output: str,
    checkpoint: str,
    key: str = "application_id",
    available_now: bool = True,
    wait: bool = True,
) -> StreamingQuery:
    """Score each key once, at its first arrival, and append the scores.

    The model is fitted beforehand and applied as a fixed transformation.
    The duplicate check keeps every key seen in state, with no watermark:
    a watermark would drop a first arrival that comes after later-stamped
    rows, and no application may go unscored. State is sharded by key.
    """
    once = rows.dropDuplicates([key])
    scored = model.transform(once)
    p1 = vector_to_array(F.col("probability"))[1]
    out = scored.select(key, p1.alias("probability")).select(
        key, "probability", (F.col("probability") > 0.5).cast("long").alias("prediction")
    )
    writer = (
        out.writeStream.format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return _finish(writer.start(), wait and available_now)


# ---------------------------------------------------------------------------
# Manifest files


def start_manifest_ingest(
    lines: DataFrame, store: str, checkpoint: str, available_now: bool = True, wait: bool = True
) -> StreamingQuery:
    """Parse each arriving batch of delivered lines into the delivery store.

    Batch N writes ``typed``, ``quarantine`` and ``ledger`` parts named N; a
    redelivered file replaces its earlier rows in ``deliveries.current_table``.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        deliveries.write_batch(batch, store, batch_id)

    writer = lines.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return _finish(writer.start(), wait and available_now)
