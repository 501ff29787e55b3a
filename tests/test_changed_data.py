"""Jobs on data that changes or leaves the usual shape: refits, redeliveries, new gaps, odd text."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tabprep.operators import encoding, missing, outliers, profile
from tabprep.operators.joins import salted_join
from tabprep.plans import passenger_jobs
from tabprep.plans.recipes import PASSENGER_RECIPE, fit_recipe
from tabprep.sources import deliveries
from tabprep.sources.csv_text import CsvField, parse_csv_lines, read_csv
from tabprep.sources.tables import passengers

DAY = dt.datetime(2026, 1, 1)


def test_rows_without_key_spread_over_partitions(spark):
    rows = spark.range(4000).select(F.lit(None).cast("string").alias("k"), "id")
    stats = spark.createDataFrame([("a", 1, 10)], "k string, v long, n long")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined = salted_join(rows, stats, "k", "n")
        sizes = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert sum(sizes) == 4000 and len(sizes) > 1 and max(sizes) < 3000


def test_dummies_keep_the_values_text(spark):
    df = spark.createDataFrame([(-1, "a b"), (0, "a_b"), (2, "c.d")], "n long, s string")
    out = encoding.one_hot_encode(df, ["n", "s"], drop_first=False)
    assert out.columns == ["n_-1", "n_0", "n_2", "s_a b", "s_a_b", "s_c.d"]
    assert out.count() == 3


def test_clashing_dummy_names_are_an_error(spark):
    df = spark.createDataFrame([("x", 1), ("y", 2)], "s string, s_y long")
    with pytest.raises(ValueError, match="'s_y'.*value 'y' of column 's'"):
        encoding.one_hot_encode(df, ["s"])


def test_many_groups_survive_saving(spark, tmp_path):
    df = spark.range(120_000).select(F.col("id").cast("string").alias("g"), F.col("id").cast("double").alias("v"))
    model = missing.GroupMedianImputer(valueCol="v", groupCol="g").fit(df)
    model.save(str(tmp_path / "model"))
    loaded = missing.GroupMedianImputerModel.load(str(tmp_path / "model"))
    gaps = spark.createDataFrame([("119999", None), ("7", None), ("none", None)], "g string, v double")
    assert sorted(loaded.transform(gaps).collect(), key=str) == [("119999", 119999.0), ("7", 7.0), ("none", None)]


def test_replaced_table_is_fitted_again(spark, sf_small, tmp_path):
    table = passengers(spark, sf_small)
    path = str(tmp_path / "passenger_manifest.parquet")
    table.write.parquet(path)
    before = passenger_jobs.fitted_transform_apply(spark, str(tmp_path)).agg(F.max("fare")).first()[0]
    table.withColumn("fare", F.col("fare") * 100).write.mode("overwrite").parquet(path)
    after = passenger_jobs.fitted_transform_apply(spark, str(tmp_path)).agg(F.max("fare")).first()[0]
    assert after == pytest.approx(100 * before)


def test_recipe_leaves_no_gap_in_new_rows(spark, sf_small):
    table = passengers(spark, sf_small).withColumn("fare", F.coalesce(F.nanvl("fare", F.lit(8.0)), F.lit(8.0)))
    text_key = table.withColumn("passenger_id", F.concat(F.lit("p"), "passenger_id"))
    model = fit_recipe(text_key, PASSENGER_RECIPE)
    new = text_key.limit(20).withColumns(
        {"fare": F.lit(None).cast("double"), "embarked": F.lit("new port"), "sex": F.lit("new value")}
    )
    rows = model.transform(new).drop("survived").collect()
    assert len(rows) == 20
    assert all(v is not None for r in rows for v in r)
    assert all(r["passenger_id"].startswith("p") for r in rows)
    assert {r["voyage_id"] for r in rows} <= {r[0] for r in table.select("voyage_id").distinct().collect()}


def _lines(spark, rows):
    return spark.createDataFrame(rows, "file_name string, line_no long, line string, delivered_at timestamp_ntz")


def test_redelivery_of_a_header_alone_empties_the_file(spark, tmp_path):
    header = "PassengerId,Name"
    first = _lines(spark, [("a.csv", 1, header, DAY), ("a.csv", 2, "1,Ann", DAY)])
    later = first.union(_lines(spark, [("a.csv", 1, header, DAY + dt.timedelta(days=1))]))
    store = str(tmp_path / "store")
    assert deliveries.ingest(spark, first, store) == 0
    assert deliveries.current_table(spark, store).count() == 1
    assert deliveries.ingest(spark, later, store) == 1
    assert deliveries.current_table(spark, store).count() == 0
    assert deliveries.ingest(spark, later, store) is None


def test_quoted_headers_and_many_doubled_quotes(spark):
    fields = (CsvField("Id", "id", "long"), CsvField("Full, name", "name"))
    long_name = '"' * 100_000
    lines = [
        ('"Id","Full, name"', '7,"Ann, ""B"""'),
        ('Id,"Full, name"', '8,"' + long_name * 2 + '"'),
        ('"Id","Full, name"', '9,"open'),
        ('"Id","Full, name"', '9,a"b"c'),
        ('"Id","Full, name"', '"",""'),
    ]
    rows = parse_csv_lines(spark.createDataFrame(lines, "header string, line string"), fields).collect()
    assert [r.valid for r in rows] == [True, True, False, False, True]
    assert (rows[0].id, rows[0].name) == (7, 'Ann, "B"')
    assert rows[1].name == long_name
    assert {rows[2].reason, rows[3].reason} == {"unclosed_quote"}


def test_csv_values_are_kept_or_refused(spark, tmp_path):
    (tmp_path / "ids.csv").write_text("id,n\n12345678901234567890,1\n5,NA\n")
    read = read_csv(spark, str(tmp_path / "ids.csv"))
    assert dict(read.dtypes) == {"id": "string", "n": "bigint"}
    assert [tuple(r) for r in read.collect()] == [("12345678901234567890", 1), ("5", None)]
    wrong = read_csv(spark, str(tmp_path / "ids.csv"), schema=read.select(F.col("id").cast("long")).schema)
    with pytest.raises(Exception, match="column id cannot hold"):
        wrong.collect()


def test_preview_and_outlier_keys(spark):
    df = spark.createDataFrame([(i, float(i % 5)) for i in range(20, 0, -1)] + [(99, 1000.0)], "k long, x double")
    assert [r.k for r in profile.preview(df, ["k"], 3).collect()] == [1, 2, 3]
    assert [tuple(r) for r in outliers.outlier_keys(df, "x", "k").collect()] == [(99,)]
