"""Records of CSV files with line breaks in quotes, against Python's csv module."""

from __future__ import annotations

import csv
import io
import os
import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tabprep.plans.manifest_jobs import csv_file_read
from tabprep.sources import csv_records as R
from tabprep.sources.csv_text import MISSING_TOKENS, PASSENGER_CSV_FIELDS, read_csv
from tabprep.sources.sinks import write_files
from tabprep.sources.tables import read_table

from conftest import data_folder


def written(rows: list[list[str]], line_end: str, quoting=csv.QUOTE_MINIMAL) -> str:
    out = io.StringIO()
    csv.writer(out, lineterminator=line_end, quoting=quoting).writerows(rows)
    return out.getvalue()


@pytest.fixture
def small_splits(spark, monkeypatch):
    """Files cut into splits of a few hundred bytes, and those into even smaller chunks."""
    monkeypatch.setattr(R, "CHUNK_BYTES", 70)
    kept = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "400")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    yield
    for k, v in kept.items():
        spark.conf.set(k, v)


@pytest.mark.parametrize("encoding", ["utf-8", "iso-8859-1", "utf-16", "utf-16-be"])
def test_one_file_is_read_by_many_tasks(spark, small_splits, tmp_path, encoding):
    rng = random.Random(encoding)
    pieces = ['"', "\n", "\r\n", ",", "é", " ", "\\", "word", "\n\n", '""', "ü x"]  # made-up field contents
    rows = [["id", "text", "more"]]
    rows += [[str(i), "".join(rng.choices(pieces, k=rng.randrange(12))), rng.choice(["", "a", "b\nc"])] for i in range(150)]
    rows.append(["150", "long\n" * 100, ""])
    for i, line_end in enumerate(["\n", "\r\n"]):
        (tmp_path / f"{i}.csv").write_bytes(written(rows, line_end).encode(encoding))
    if encoding == "utf-8":
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 10
    got = read_csv(spark, str(tmp_path), missing_tokens=["-"], encoding=encoding).collect()
    expected = [(int(a), b, c) for a, b, c in rows[1:]] * 2
    assert sorted(map(tuple, got)) == sorted(expected)


def test_headers_blank_lines_and_missing_line_end(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes("\ufeff\r\n\"x\",y\r\n1,\"l\nm\"\r\n\r\n2,last".encode())
    (tmp_path / "b.csv").write_text("y,x\nother order,3\n")
    (tmp_path / "c.csv").write_text("x,y\n")
    (tmp_path / "d.csv").write_text("")
    assert sorted(map(tuple, read_csv(spark, str(tmp_path)).collect())) == [(1, "l\nm"), (2, "last"), (3, "other order")]


def test_a_stray_quote_spoils_only_its_record(spark, small_splits, tmp_path):
    # Line 150 is deliberately broken.
    lines = ["x,y"] + [f"{i},text {i}" if i != 150 else '150,"open' for i in range(300)]
    (tmp_path / "a.csv").write_text("\n".join(lines))
    records = [r.record for r in R.csv_records(spark, {str(tmp_path): "utf-8"}).collect()]
    assert sorted(records) == sorted(lines[1:])
    with pytest.raises(PySparkException, match="does not match its header"):
        read_csv(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_manifest_files_match_the_csv_module(spark, name):
    folder = data_folder(name)
    expected = []
    for f in read_table(spark, folder, "manifest_files").collect():
        text = bytes(f.content).decode(f.encoding).removeprefix("\ufeff")
        records = [r for r in csv.reader(io.StringIO(text, newline="")) if r]
        for values in records[1:]:
            named = dict(zip(records[0], values))
            row = []
            for field in PASSENGER_CSV_FIELDS:
                value = named.get(field.header)
                kind = {"long": int, "double": float}.get(field.kind, str)
                row.append(None if value is None or value in MISSING_TOKENS else kind(value))
            expected.append((f.file_id, f.file_name, *row))
    got = [tuple(r) for r in csv_file_read(spark, folder).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr) and got


def test_files_are_laid_out_unchanged(spark, tmp_path):
    rows = [(i, bytes(range(i, 256))) for i in (0, 1, 200)] + [(3, b"")]
    table = spark.createDataFrame(rows, "i int, content binary").repartition(2)
    assert write_files(table, "content", F.concat(F.lit("in/"), "i"), str(tmp_path)) == 4
    assert {int(n): (tmp_path / "in" / n).read_bytes() for n in os.listdir(tmp_path / "in")} == dict(rows)
