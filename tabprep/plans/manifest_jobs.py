"""Jobs over delivered manifest files and the typed register: parse, ingest, write.

Ingest and write jobs place their output under the session's work folder
(``spark.checkpoint.dir``); each call of a job here uses a new folder and
returns what it wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.functions.stats import nan_to_null
from tabprep.operators.dictionary import extend_dictionary, learn_dictionary, with_codes
from tabprep.session import fresh_work_folder, output_folder, reliable_checkpoint
from tabprep.sources import deliveries
from tabprep.sources.csv_records import csv_records
from tabprep.sources.csv_text import PASSENGER_CSV_FIELDS, parse_csv_lines
from tabprep.sources.sinks import read_table_folder, write_files, write_table
from tabprep.sources.tables import PASSENGER_SCHEMA, manifest_lines, passengers, read_table


def manifest_line_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Every data line of each file's latest delivery: valid or not, and why."""
    lines = deliveries.latest_delivery_lines(manifest_lines(spark, folder))
    return deliveries.classify(lines).select("file_name", "line_no", "valid", "reason")


def parse_latest_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rows of the valid lines of each file's latest delivery (no store)."""
    parsed = deliveries.classify(deliveries.latest_delivery_lines(manifest_lines(spark, folder)))
    return deliveries.typed_rows(parsed).drop("delivered_at")


def manifest_csv_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Load new deliveries into an ingest store and return its current typed table.

    Invalid lines go to the store's quarantine with their reason; a
    redelivered file replaces its earlier rows; re-running over the same
    store loads only deliveries it has not committed.
    """
    store = fresh_work_folder(spark, "manifest-ingest")
    deliveries.ingest(spark, manifest_lines(spark, folder), store)
    return deliveries.current_table(spark, store)


def manifest_table_write(spark: SparkSession, folder: str, fmt: str = "parquet") -> DataFrame:
    """Write the typed register to a folder (replacing its contents) and read it back."""
    out = output_folder(spark, f"passenger_manifest-{fmt}", folder)
    write_table(passengers(spark, folder), out, fmt)
    return read_table_folder(spark, out, PASSENGER_SCHEMA, fmt)


MANIFEST_TABLE_WRITE_SQL = "SELECT * FROM passenger_manifest"


def unpack_manifest_files(files: DataFrame, folder: str) -> list[str]:
    """Lay out delivered files as they came, below ``folder`` by encoding and id; returns the encodings."""
    encodings = [r[0] for r in files.select("encoding").distinct().orderBy("encoding").collect()]
    write_files(files, "content", F.concat_ws("/", "encoding", "file_id", "file_name"), folder)
    return encodings


def read_manifest_files(spark: SparkSession, folder: str, encodings: list[str]) -> DataFrame:
    """Every record of unpacked manifest files: its file, whether it is valid, why not, and its typed fields."""
    records = csv_records(spark, {f"{folder}/{e}": e for e in encodings})
    parsed = parse_csv_lines(records, line_col="record", keep=("file", "record"))
    return parsed.select(
        F.regexp_extract("file", "/([0-9]+)/[^/]+$", 1).cast("long").alias("file_id"),
        F.regexp_extract("file", "([^/]+)$", 1).alias("file_name"),
        *[c for c in parsed.columns if c != "file"],
    )


def load_manifest_files(spark: SparkSession, folder: str) -> DataFrame:
    """Unpack the delivered manifest files, read them all and write every record to a new output folder.

    ``valid=true`` there holds the typed rows, ``valid=false`` the invalid records with
    their text and a reason. Returns both.
    """
    files = read_table(spark, folder, "manifest_files")
    laid_out = fresh_work_folder(spark, "manifest-files")
    encodings = unpack_manifest_files(files, laid_out)
    if not encodings:
        return spark.createDataFrame([], f"{MANIFEST_FILE_SCHEMA}, record string, reason string, valid boolean")
    out = fresh_work_folder(spark, "manifest-file-rows")
    parsed = read_manifest_files(spark, laid_out, encodings)
    # Valid rows do not need their text any more.
    parsed = parsed.withColumn("record", F.when(~F.col("valid"), F.col("record")))
    parsed.write.partitionBy("valid").parquet(out)
    return spark.read.schema(parsed.schema).parquet(out)


def csv_file_read(spark: SparkSession, folder: str) -> DataFrame:
    """All passengers of the delivered manifest files in one typed table."""
    columns = ["file_id", "file_name", *[f.column for f in PASSENGER_CSV_FIELDS]]
    return load_manifest_files(spark, folder).where("valid").select(*columns)


MANIFEST_FILE_SCHEMA = "file_id long, file_name string, " + ", ".join(
    f"{f.column} {f.kind}" for f in PASSENGER_CSV_FIELDS
)


TEXT_LABEL_COLUMNS = ["name", "ticket", "cabin"]


def text_label_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Codes for all names, tickets and cabins, learned on the register and extended by the deliveries.

    Writes the register's dictionary, the extended one, and both tables with codes in
    place of text, each to a folder of its own below one output folder.
    """
    out = fresh_work_folder(spark, "text-labels")
    register, delivered = passengers(spark, folder), manifest_csv_ingest(spark, folder)

    def saved(table: DataFrame, name: str) -> DataFrame:
        write_table(table, f"{out}/{name}")
        return spark.read.parquet(f"{out}/{name}")

    known = saved(learn_dictionary(register, TEXT_LABEL_COLUMNS), "register-dictionary")
    extended = saved(extend_dictionary(known, delivered, TEXT_LABEL_COLUMNS), "dictionary")
    saved(with_codes(register, known, TEXT_LABEL_COLUMNS), "register")
    saved(with_codes(delivered, extended, TEXT_LABEL_COLUMNS), "delivered")
    return extended.join(known.select("column", "label", F.col("n_rows").alias("n_register")), ["column", "label"], "left").select(
        "column", "label", "code", F.coalesce("n_register", F.lit(0)).alias("n_register"), F.col("n_rows").alias("n_delivered")
    )


# How each port and sex is written in the combined table, by its lower-case spelling without outer spaces.
SEX_SPELLINGS = {"female": "female", "f": "female", "male": "male", "m": "male"}
PORT_SPELLINGS = {"s": "S", "c": "C", "q": "Q"}


def clean_passengers(df: DataFrame) -> DataFrame:
    """The fields of a passenger file, cleaned: one spelling per sex and port, one kind of missing.

    Known spellings are told apart without regard to case and outer spaces; any other
    text stays as it is. Empty text and NaN become null. Repeated rows are kept once.
    """

    def respelled(c: str, spellings: dict[str, str]):
        known = F.create_map(*[F.lit(x) for pair in spellings.items() for x in pair])
        return F.coalesce(F.try_element_at(known, F.lower(F.trim(c))), F.col(c))

    cleaned = df.withColumns({"sex": respelled("sex", SEX_SPELLINGS), "embarked": respelled("embarked", PORT_SPELLINGS)})

    def present(c: str, kind: str):
        if kind == "string":
            return F.nullif(F.col(c), F.lit(""))
        return nan_to_null(c) if kind == "double" else F.col(c)

    return cleaned.select(*[present(f.column, f.kind).alias(f.column) for f in PASSENGER_CSV_FIELDS]).distinct()


def passenger_source_union(spark: SparkSession, folder: str) -> DataFrame:
    """Register, delivered lines and exported files as one clean passenger table.

    Writes it below a new output folder, by source, beside the lines and records that
    could not be read, with their source, file, text and reason.
    """
    out = fresh_work_folder(spark, "passenger-sources")
    latest = deliveries.latest_delivery_lines(manifest_lines(spark, folder))
    delivered = {
        "lines": reliable_checkpoint(deliveries.classify(latest)).withColumnRenamed("line", "record"),
        "files": load_manifest_files(spark, folder),
    }
    for source, rows in delivered.items():
        unread = rows.where("not valid").select("file_name", "record", "reason")
        unread.write.parquet(f"{out}/unread/source={source}")
    for source, rows in {"register": passengers(spark, folder), **delivered}.items():
        read = rows.where("valid") if source in delivered else rows
        clean_passengers(read).write.parquet(f"{out}/passengers/source={source}")
    fields = [f.column for f in PASSENGER_CSV_FIELDS]
    return spark.read.parquet(f"{out}/passengers").select("source", *fields)
