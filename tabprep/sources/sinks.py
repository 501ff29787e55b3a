"""Writing tables to folders that read back to the same rows."""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Microsecond timestamps survive a CSV round trip only with an explicit pattern.
TIMESTAMP_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    # Spark trims values on write by default; ' S' must stay ' S'.
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_PATTERN,
    "timestampNTZFormat": TIMESTAMP_PATTERN,
}


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write ``df`` to ``path``, replacing what the folder held (never appending).

    Parquet keeps types, NaN and null exactly. CSV is header-bearing text:
    null is an empty field, and fields holding a comma, quote or line break
    are quoted with inner quotes doubled.
    """
    writer = df.write.mode("overwrite")
    if fmt == "parquet":
        writer.parquet(path)
    elif fmt == "csv":
        writer.options(**CSV_OPTIONS).csv(path)
    else:
        raise ValueError(f"unknown format {fmt!r}; use 'parquet' or 'csv'")


def read_table_folder(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """Read a folder written by ``write_table`` with the schema it was written from."""
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    if fmt == "csv":
        return spark.read.schema(schema).options(**CSV_OPTIONS).option("multiLine", "true").csv(path)
    raise ValueError(f"unknown format {fmt!r}; use 'parquet' or 'csv'")


def write_files(files: DataFrame, content: str, name: Column, folder: str) -> int:
    """Write each row's ``content`` bytes, unchanged, as the file ``name`` below ``folder``.

    Returns the number of files. Names may hold subfolders and must differ. Tasks
    write to ``folder`` themselves, so it must be storage that all of them share, by
    path or by a URI that pyarrow knows. A file appears under its name only once it
    is complete; a repeated task replaces it by the same bytes.
    """

    def write(batches):
        store, root = fs.FileSystem.from_uri(folder)
        written = 0
        for batch in batches:
            for path, data in zip(batch.column("name").to_pylist(), batch.column("content")):
                parent, _, last = f"{root}/{path}".rpartition("/")
                store.create_dir(parent)
                unfinished = f"{parent}/_{uuid.uuid4().hex}"
                with store.open_output_stream(unfinished) as out:
                    out.write(data.as_buffer())
                store.move(unfinished, f"{parent}/{last}")
                written += 1
        yield pa.RecordBatch.from_arrays([pa.array([written])], ["written"])

    done = files.select(name.alias("name"), F.col(content).cast("binary").alias("content")).mapInArrow(
        write, "written long"
    )
    return done.agg(F.coalesce(F.sum("written"), F.lit(0))).first()[0]
