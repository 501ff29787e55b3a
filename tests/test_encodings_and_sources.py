"""Rates from other rows, rank correlation, fill errors and the combined passenger table."""

from __future__ import annotations

import os
from collections import defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tabprep.operators.fill_error import fill_errors
from tabprep.operators.rank_correlation import rank_correlation
from tabprep.operators.target_encoding import level_targets, with_target_rates
from tabprep.plans import manifest_jobs

from conftest import data_folder

# One level holds most rows; "" and null are levels of their own; "solo" occurs once.
RATED = [(i, i % 3, (i % 4 == 0) * 1 if i % 5 else None, "hot") for i in range(60)] + [
    (60, 0, 1, None), (61, 1, 0, None), (62, 2, None, None), (63, 0, 1, ""), (64, 1, 1, "solo"), (65, 2, None, "solo"),
    (66, 2, None, "unlabeled"),
]


def _rates(spark, rows):
    table = spark.createDataFrame(rows, "id long, fold long, t long, level string")
    levels = level_targets(table, "level", "t", "fold", 3)
    return {r.id: r.level_rate for r in with_target_rates(table, levels, "level", "t", "fold").collect()}


def test_rates_come_from_other_folds(spark):
    got = _rates(spark, RATED)
    for i, fold, t, level in RATED:
        others = [(v, x) for _, f, x, v in RATED if x is not None and (t is None or f != fold)]
        own_level = [x for v, x in others if v == level]
        used = own_level or [x for _, x in others]
        assert got[i] == pytest.approx(sum(used) / len(used)), (i, level)


def test_own_target_never_changes_the_rate(spark):
    before = _rates(spark, RATED)
    for at in (1, 60, 64):
        i, fold, t, level = RATED[at]
        after = _rates(spark, RATED[:at] + [(i, fold, 1 - t, level)] + RATED[at + 1 :])
        assert after[i] == before[i]


def test_rates_without_labels_or_rows(spark):
    assert set(_rates(spark, [(1, 0, None, "a"), (2, 1, None, None)]).values()) == {None}
    assert _rates(spark, []) == {}


def test_rank_correlation_equals_pandas(spark):
    # Ties, gaps in different rows, NaN, a constant column and one that is never filled.
    rows = [
        (float(i % 7), float(i * i % 11) if i % 3 else None, float(-i) if i % 4 else float("nan"), 5.0, None)
        for i in range(50)
    ]
    table = spark.createDataFrame(rows, "b double, a double, C double, same double, none double").repartition(5)
    expected = pd.DataFrame(rows, columns=table.columns, dtype=float)
    got = {(r.column_a, r.column_b): (r.n, r.correlation) for r in rank_correlation(table, table.columns).collect()}
    assert len(got) == 10 and ("C", "a") in got
    for (a, b), (n, correlation) in got.items():
        both = expected[[a, b]].dropna()
        assert n == len(both)
        if {"same", "none"} & {a, b}:
            assert correlation is None
        else:
            assert correlation == pytest.approx(both[a].rank().corr(both[b].rank()), abs=1e-12)
    assert {tuple(r)[2:] for r in rank_correlation(table.limit(0), ["a", "b"]).collect()} == {(0, None)}


def test_fill_errors_of_known_groups(spark):
    rows = [("x", 10.0, False), ("x", 12.0, False), ("y", 20.0, False), ("x", 11.0, True), ("z", 11.0, True), (None, 12.0, True)]
    table = spark.createDataFrame(rows, "g string, v double, hide boolean")
    groupings = {"all": F.lit("all"), "g": F.col("g")}
    got = {r.grouping: tuple(r)[1:] for r in fill_errors(table, "v", F.col("hide"), groupings).collect()}
    assert got == {"all": (3, 0, pytest.approx(2 / 3), 1.0), "g": (3, 2, pytest.approx(1 / 3), 0.0)}
    for part in ("hide", "not hide"):
        only = {r.grouping: r for r in fill_errors(table.where(part), "v", F.col("hide"), groupings).collect()}
        assert set(only) == {"all", "g"} and all(r.mean_abs_error is None and r.median_abs_error is None for r in only.values())


def test_cleaned_passengers(spark):
    schema = ", ".join(f"{f.column} {f.kind}" for f in manifest_jobs.PASSENGER_CSV_FIELDS)

    def row(sex, port, age=3.0, cabin=None):
        return (1, None, 3, " A\n B ", sex, age, 0, 0, "T", 1.0, cabin, port)

    rows = [row(" FEMALE ", "s "), row("f", " S"), row("M", "c"), row("x ", "", float("nan"), ""), row(None, " ", None)]
    got = manifest_jobs.clean_passengers(spark.createDataFrame(rows, schema)).collect()
    assert {(r.sex, r.embarked, r.age, r.cabin) for r in got} == {
        ("female", "S", 3.0, None), ("male", "C", 3.0, None), ("x ", None, None, None), (None, " ", None, None)
    }
    assert len(got) == 4 and {r.name for r in got} == {" A\n B "}


def test_sources_do_not_change_each_other(spark, tmp_path):
    folder = data_folder("sf0.001")
    tables = ("passenger_manifest", "manifest_lines", "manifest_files")
    whole = defaultdict(set)
    for r in manifest_jobs.passenger_source_union(spark, folder).collect():
        assert tuple(r) not in whole[r.source]
        whole[r.source].add(tuple(r))
    assert set(whole) == {"register", "lines", "files"}
    for source, kept in zip(("register", "lines", "files"), tables):
        for name in tables:
            rows = spark.read.parquet(os.path.join(folder, f"{name}.parquet"))
            (rows if name == kept else rows.limit(0)).write.parquet(f"{tmp_path}/{source}/{name}.parquet")
        alone = {tuple(r) for r in manifest_jobs.passenger_source_union(spark, f"{tmp_path}/{source}").collect()}
        assert alone == whole[source]
