"""Numbering rows, coding any number of labels, and fitted models that carry tables."""

from __future__ import annotations

import random
import shutil
from collections import Counter

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tabprep.operators import dictionary as D
from tabprep.operators import encoding
from tabprep.operators.missing import GroupMedianImputer, missing_correlation
from tabprep.operators.numbering import equal_groups, numbered
from tabprep.plans import manifest_jobs
from tabprep.plans.model_jobs import risk_gains

from conftest import data_folder


def test_numbers_follow_the_order_in_every_group(spark):
    rng = random.Random(2)
    # One group holds most rows, and most of its rows tie.
    rows = [(rng.choice("aaaaab"), rng.choice([1.0, 1.0, 1.0, 2.0, -3.0]), i) for i in range(3000)]
    table = spark.createDataFrame(rows, "g string, v double, id long").repartition(7)
    got = {r.id: r.number for r in numbered(table, [F.desc("v"), "id"], within=["g"]).collect()}
    for g in "ab":
        expected = sorted((-v, i) for h, v, i in rows if h == g)
        assert [got[i] for _, i in expected] == list(range(len(expected)))
    assert numbered(table.limit(0), ["id"]).count() == 0


@pytest.mark.parametrize("total", [0, 3, 10, 27, 100])
def test_equal_groups_put_larger_ones_first(spark, total):
    rows = spark.range(total).select(equal_groups(F.col("id"), F.lit(total), 10).alias("g")).collect()
    sizes = [n for _, n in sorted(Counter(r.g for r in rows).items())]
    assert sizes == [total // 10 + (i < total % 10) for i in range(min(total, 10))]


def test_gains_of_known_risks(spark):
    rows = [(i, int(i < 3), 0.5 if i < 4 else 0.1) for i in range(12)]
    got = risk_gains(spark.createDataFrame(rows, "k long, t long, p double"), "k", "t", "p", 5).orderBy("risk_group").collect()
    assert [(r.n, r.n_default, round(r.cumulative_share, 6)) for r in got] == [
        (3, 3, 1.0), (3, 0, 1.0), (2, 0, 1.0), (2, 0, 1.0), (2, 0, 1.0)
    ]
    assert (got[1].max_probability, got[1].min_probability) == (0.5, 0.1)
    none = risk_gains(spark.createDataFrame([(1, 0, 0.2)], "k long, t long, p double"), "k", "t", "p").first()
    assert none.cumulative_share is None


def test_more_levels_than_a_plan_can_spell_out(spark):
    n = encoding.MAX_LEVELS + 1
    rows = [(i, f"v{i % n:05d}", (i % n) * 2) for i in range(2 * n)] + [(-1, None, None)]
    table = spark.createDataFrame(rows, "id long, s string, x long")
    coded = {r.id: r for r in encoding.label_encode(table, ["s", "x"]).collect()}
    assert all((coded[i].s, coded[i].x) == (i % n, i % n) for i in range(2 * n))
    assert (coded[-1].s, coded[-1].x) == (n, n)
    for drop_first in (True, False):
        vectors = {r.id: r.s for r in encoding.one_hot_encode(table.drop("x"), ["s"], drop_first=drop_first).collect()}
        assert vectors[-1].numNonzeros() == 0 and vectors[-1].size == n - drop_first
        assert all(vectors[i].indices.tolist() == ([i - drop_first] if i >= drop_first else []) for i in range(n))


def test_a_million_labels(spark):
    n = 1_000_000
    table = spark.range(n).select("id", F.format_string("%07d", "id").alias("s"))
    wrong = encoding.label_encode(table, ["s"]).where("s is null or s <> id")
    assert wrong.count() == 0


def test_extended_codes_never_change(spark):
    first = spark.createDataFrame([("b",), ("é",), ("a",), ("a",), ("",), (None,)], "s string")
    later = spark.createDataFrame([("aa",), ("b",), ("Z",), ("Z",)], "s string")
    known = D.learn_dictionary(first, ["s"])
    codes = {r.label: (r.code, r.n_rows) for r in known.collect()}
    assert codes == {"": (0, 1), "a": (1, 2), "b": (2, 1), "é": (3, 1)}
    extended = D.extend_dictionary(known, later, ["s"])
    codes = {r.label: (r.code, r.n_rows) for r in extended.collect()}
    assert codes == {"": (0, 0), "a": (1, 0), "b": (2, 1), "é": (3, 0), "Z": (4, 2), "aa": (5, 1)}
    assert sorted(r.s for r in D.with_codes(later, extended, ["s"]).collect()) == [2, 4, 4, 5]
    assert D.extend_dictionary(known, later.limit(0), ["s"]).count() == 4
    assert D.extend_dictionary(known.limit(0), later, ["s"]).agg(F.max("code")).first()[0] == 2


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_text_labels_of_register_and_deliveries(spark, name):
    folder = data_folder(name)
    register = spark.read.parquet(f"{folder}/passenger_manifest.parquet").collect()
    delivered = manifest_jobs.parse_latest_deliveries(spark, folder).collect()
    expected = set()
    for c in ("name", "ticket", "cabin"):
        old, new = (Counter(r[c] for r in rows if r[c] is not None) for rows in (register, delivered))
        labels = sorted(old) + sorted(set(new) - set(old))
        expected |= {(c, label, i, old[label], new[label]) for i, label in enumerate(labels)}
    assert {tuple(r) for r in manifest_jobs.text_label_dictionary(spark, folder).collect()} == expected


def test_models_take_their_tables_along(spark, tmp_path):
    rows = [(f"k{i}", float(i), i) for i in range(30)] + [("k3", None, 30), ("new", None, 31)]
    table = spark.createDataFrame(rows, "g string, v double, id long")
    stages = [GroupMedianImputer(valueCol="v", groupCol="g").fit(table), encoding.LabelEncoder(columns=["g"], maxLevels=5).fit(table)]
    model = PipelineModel(stages=stages)
    before = sorted(model.transform(table).collect(), key=lambda r: r.id)
    model.save(str(tmp_path / "saved"))
    shutil.copytree(tmp_path / "saved", tmp_path / "copy")
    copy = PipelineModel.load(str(tmp_path / "copy"))
    tables = [s.getStats()["table"] for s in (copy.stages[0], copy.stages[1].stages[-1])]
    assert all(t.startswith(str(tmp_path / "copy")) for t in tables)
    assert sorted(copy.transform(table).collect(), key=lambda r: r.id) == before
    assert before[30].v == 3.0


def test_gaps_that_go_together(spark):
    rows = [(None, None, 1, None, i) for i in range(5)] + [(1, 1, None, None, i) for i in range(5)]
    table = spark.createDataFrame(rows, "b int, a int, c int, gone int, full int")
    got = {(r.column_a, r.column_b): tuple(r)[2:] for r in missing_correlation(table).collect()}
    assert got == {("a", "b"): (5, 5, 1.0), ("a", "c"): (0, 10, -1.0), ("b", "c"): (0, 10, -1.0)}
    assert missing_correlation(table.limit(0)).count() == 0
