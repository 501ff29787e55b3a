"""Round trips through the table writer and the CSV readers."""

from __future__ import annotations

import math
import os
import tempfile

from tabprep.sources.csv_text import PASSENGER_CSV_FIELDS, parse_csv_lines, read_csv
from tabprep.sources.sinks import read_table_folder, write_table
from tabprep.sources.tables import PASSENGER_SCHEMA

from conftest import data_folder


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b
    return a == b


def test_parquet_round_trip_is_exact_and_overwrites(spark):
    folder = data_folder("odd")
    df = spark.read.parquet(f"{folder}/passenger_manifest.parquet")
    out = os.path.join(tempfile.mkdtemp(prefix="tabprep-write-"), "t")
    write_table(df.limit(10), out)
    write_table(df, out)
    back = read_table_folder(spark, out, PASSENGER_SCHEMA)
    assert back.count() == df.count()
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0


def test_csv_round_trip_keeps_rows(spark):
    folder = data_folder("odd")
    df = spark.read.parquet(f"{folder}/passenger_manifest.parquet")
    out = os.path.join(tempfile.mkdtemp(prefix="tabprep-csv-"), "t")
    write_table(df, out, "csv")
    back = read_table_folder(spark, out, PASSENGER_SCHEMA, "csv")

    def norm(rows):
        out = []
        for r in rows:
            vals = []
            for v in r:
                if isinstance(v, float) and math.isnan(v):
                    v = None
                if v == "":
                    v = None
                vals.append(v)
            out.append(tuple(vals))
        return sorted(out, key=repr)

    a, b = norm(df.collect()), norm(back.collect())
    assert len(a) == len(b)
    bad = [(r, s) for r, s in zip(a, b) if not all(_same(x, y) for x, y in zip(r, s))]
    assert not bad, bad[:3]


def test_read_csv_tokens_quotes_and_types(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="tabprep-read-"), "x.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('id,text,value\n1,"x, ""y, z"" w",NA\n2,plain,2.5\n3,NULL,#N/A\n')
    df = read_csv(spark, path)
    assert [f.dataType.simpleString() for f in df.schema.fields] == ["bigint", "string", "double"]
    rows = [tuple(r) for r in df.orderBy("id").collect()]
    assert rows == [(1, 'x, "y, z" w', None), (2, "plain", 2.5), (3, None, None)]


def test_parse_lines_reasons(spark):
    header = ",".join(f.header for f in PASSENGER_CSV_FIELDS)
    # Made-up manifest lines for the test, one per check.
    lines = [
        ('1,0,3,"Roe, Mr. A",male,22,1,0,T1,7.25,,S', True, None),
        ('2,1,1,"Doe, Mrs. B (""Bee"")",female,NA,0,0,T2,71.28,C85,C', True, None),
        ('3,0,3,"Unclosed, Mr. C,male,20,0,0,T3,8.05,,S', False, "unclosed_quote"),
        ("4,0,3,Short,male", False, "field_count"),
        ("5,0,3,X,male,twenty,0,0,T5,8.05,,S", False, "bad_number"),
    ]
    df = spark.createDataFrame([(i, l[0], header) for i, l in enumerate(lines)], "i long, line string, header string")
    got = parse_csv_lines(df, keep=("i",)).orderBy("i").collect()
    assert [(r["valid"], r["reason"]) for r in got] == [(l[1], l[2]) for l in lines]
    assert got[1]["name"] == 'Doe, Mrs. B ("Bee")' and got[1]["age"] is None
    assert got[0]["fare"] == 7.25 and got[0]["cabin"] is None
