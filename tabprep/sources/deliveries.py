"""Delivered CSV files that arrive as rows of text, one row per physical line.

A delivery is all lines of one ``file_name`` with one ``delivered_at``. A
file delivered again later replaces its earlier delivery. This module finds
each delivery's header, types its data lines (``parse_csv_lines``) and keeps
an ingest store that loads every delivery exactly once:

``<store>/typed/batch=N``       valid rows, typed, with the delivery time
``<store>/quarantine/batch=N``  invalid lines with the reason
``<store>/ledger/batch=N``      the deliveries of batch N, written last

A batch counts once its ledger part exists. A run that stops before that
leaves folders no reader looks at, and the next run loads those deliveries
again under the same batch number, replacing them, so nothing is lost and
nothing is counted twice. The current table keeps, per file, the rows of its
latest committed delivery. One ingest run writes to a store at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tabprep.operators.joins import salted_join
from tabprep.sources.csv_text import PASSENGER_CSV_FIELDS, CsvField, parse_csv_lines, strip_line_end

DELIVERY = ("file_name", "delivered_at")


def _data_line() -> F.Column:
    """Data lines: not the header, and not empty once the line end is gone."""
    return (F.col("line_no") > 1) & (strip_line_end(F.col("line")) != "")


def latest_delivery_lines(lines: DataFrame) -> DataFrame:
    """Data lines of each file's latest delivery, with that delivery's header.

    One aggregate per file (latest time, its header line, the line count)
    joined back on the file name; a file holding a large share of all lines
    is salted across tasks (``salted_join``).
    """
    files = lines.groupBy("file_name").agg(
        F.max("delivered_at").alias("__latest"),
        F.max(F.when(F.col("line_no") == 1, F.struct("delivered_at", "line"))).alias("__h"),
        F.count(F.lit(1)).alias("__lines"),
    )
    joined = salted_join(
        lines, files, "file_name", "__lines", how="inner", salt_by=["line_no", "delivered_at"]
    ).where(F.col("delivered_at") == F.col("__latest"))
    header = F.when(F.col("__h.delivered_at") == F.col("__latest"), F.col("__h.line"))
    return joined.where(_data_line()).select(
        "file_name", "line_no", "line", "delivered_at", header.alias("header")
    )


def delivery_lines(lines: DataFrame) -> DataFrame:
    """Data lines of every delivery, each with its own delivery's header.

    Headers are one row per delivery; a delivery holding a large share of
    all lines is salted across tasks when they are joined back.
    """
    keyed = lines.withColumn("__delivery", F.struct(*DELIVERY))
    headers = keyed.groupBy("__delivery").agg(
        F.max(F.when(F.col("line_no") == 1, F.col("line"))).alias("header"),
        F.count(F.lit(1)).alias("__lines"),
    )
    data = keyed.where(_data_line())
    return salted_join(data, headers, "__delivery", "__lines", salt_by=["line_no"]).select(
        "file_name", "line_no", "line", "delivered_at", "header"
    )


def classify(lines_with_header: DataFrame, fields=PASSENGER_CSV_FIELDS) -> DataFrame:
    """Typed columns plus ``valid`` and ``reason`` for each data line."""
    return parse_csv_lines(
        lines_with_header, fields, keep=("file_name", "line_no", "line", "delivered_at")
    )


def typed_rows(parsed: DataFrame, fields: tuple[CsvField, ...] = PASSENGER_CSV_FIELDS) -> DataFrame:
    return parsed.where("valid").select(
        "file_name", "line_no", *[f.column for f in fields], "delivered_at"
    )


def quarantine_rows(parsed: DataFrame) -> DataFrame:
    return parsed.where(~F.col("valid")).select("file_name", "line_no", "line", "reason", "delivered_at")


# ---------------------------------------------------------------------------
# Ingest store


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def committed_deliveries(spark: SparkSession, store: str) -> DataFrame | None:
    """(file_name, delivered_at, batch) of committed batches, or None for a new store."""
    path = f"{store}/ledger"
    if not _path_exists(spark, path):
        return None
    return spark.read.parquet(path)


def write_batch(lines: DataFrame, store: str, batch: int) -> None:
    """Parse and write one batch of delivered lines; re-writing a batch replaces it.

    The ledger part is written last: it is what makes the batch count. It names
    every delivery with any line, so one that holds only a header counts and
    replaces the file's earlier rows by none.
    """
    parsed = classify(delivery_lines(lines)).persist()
    try:
        typed_rows(parsed).write.mode("overwrite").parquet(f"{store}/typed/batch={batch}")
        quarantine_rows(parsed).write.mode("overwrite").parquet(f"{store}/quarantine/batch={batch}")
        lines.select(*DELIVERY).distinct().write.mode("overwrite").parquet(f"{store}/ledger/batch={batch}")
    finally:
        parsed.unpersist()


def ingest(spark: SparkSession, lines: DataFrame, store: str) -> int | None:
    """Load the deliveries in ``lines`` that the store has not committed yet.

    Returns the new batch number, or None when there was nothing new.
    """
    done = committed_deliveries(spark, store)
    batch = 0
    if done is not None:
        lines = lines.join(done.select(*DELIVERY).distinct(), list(DELIVERY), "left_anti")
        top = done.agg(F.max("batch")).first()[0]
        batch = 0 if top is None else int(top) + 1
    if lines.limit(1).count() == 0:
        return None
    write_batch(lines, store, batch)
    return batch


def current_table(spark: SparkSession, store: str, fields=PASSENGER_CSV_FIELDS) -> DataFrame:
    """Per file, the typed rows of its latest committed delivery."""
    done = committed_deliveries(spark, store)
    columns = ["file_name", "line_no", *[f.column for f in fields]]
    if done is None:
        raise FileNotFoundError(f"no committed batches in {store}")
    latest = done.groupBy("file_name").agg(F.max("delivered_at").alias("delivered_at"))
    committed = done.select("batch").distinct()
    rows = spark.read.parquet(f"{store}/typed").join(committed, "batch", "left_semi")
    return rows.join(latest, ["file_name", "delivered_at"], "left_semi").select(*columns)


def current_quarantine(spark: SparkSession, store: str) -> DataFrame:
    """Invalid lines of each file's latest committed delivery, with the reason."""
    done = committed_deliveries(spark, store)
    if done is None:
        raise FileNotFoundError(f"no committed batches in {store}")
    latest = done.groupBy("file_name").agg(F.max("delivered_at").alias("delivered_at"))
    committed = done.select("batch").distinct()
    rows = spark.read.parquet(f"{store}/quarantine").join(committed, "batch", "left_semi")
    return rows.join(latest, ["file_name", "delivered_at"], "left_semi").select(
        "file_name", "line_no", "line", "reason"
    )
