"""The approximate jobs stay within their error bounds of the exact answers."""

from __future__ import annotations

import os

import duckdb
import pytest

from tabprep.plans import application_jobs, passenger_jobs

from conftest import data_folder, data_root

FOLDERS = ["sf0.01", "odd"]


def _exact(con, table, column, q):
    v = f"CASE WHEN isnan({column}) THEN NULL ELSE {column} END" if column != "application_id" else column
    return con.execute(f"SELECT quantile_cont({v}, {min(max(q, 0.0), 1.0)}) FROM {table}").fetchall()[0][0]


def _con(folder):
    con = duckdb.connect()
    for t in ("loan_applications", "passenger_manifest"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_approx_fences_within_rank_error(spark, folder_name):
    folder = data_folder(folder_name)
    con = _con(folder)
    for r in application_jobs.approx_outlier_fences(spark, folder).collect():
        if r["n"] == 0:
            continue
        for name, q in (("q1", 0.25), ("q3", 0.75)):
            lo = _exact(con, "loan_applications", r["column"], q - 0.01)
            hi = _exact(con, "loan_applications", r["column"], q + 0.01)
            assert lo - 1e-9 <= r[name] <= hi + 1e-9, (r["column"], name, r[name], lo, hi)
        iqr = r["q3"] - r["q1"]
        assert r["low"] == r["q1"] - 1.5 * iqr and r["up"] == r["q3"] + 1.5 * iqr


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_approx_summary_within_rank_error(spark, folder_name):
    folder = data_folder(folder_name)
    con = _con(folder)
    exact = {r["column"]: r for r in application_jobs.numeric_summary(spark, folder).collect()}
    for r in application_jobs.approx_numeric_summary(spark, folder).collect():
        e = exact[r["column"]]
        assert (r["count"], r["min"], r["max"]) == (e["count"], e["min"], e["max"])
        for p in (5, 50, 95, 99):
            q = p / 100
            lo = _exact(con, "loan_applications", r["column"], q - 0.01)
            hi = _exact(con, "loan_applications", r["column"], q + 0.01)
            if lo is not None:
                assert lo - 1e-9 <= r[f"p{p:02d}"] <= hi + 1e-9


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_approx_distinct_counts(spark, folder_name):
    folder = data_folder(folder_name)
    con = _con(folder)
    for r in application_jobs.approx_distinct_counts(spark, folder).collect():
        c = r["column"]
        types = dict(con.execute(f"SELECT column_name, column_type FROM (DESCRIBE {r['table_name']})").fetchall())
        v = f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END" if types[c] == "DOUBLE" else c
        exact = con.execute(f"SELECT count(DISTINCT {v}) FROM {r['table_name']}").fetchall()[0][0]
        if exact <= 25:
            assert r["approx_distinct"] == exact, (c, r["approx_distinct"], exact)
        else:
            assert abs(r["approx_distinct"] - exact) <= 0.05 * exact, (c, r["approx_distinct"], exact)


def test_approx_group_median_for_large_groups(spark):
    folder = os.path.join(data_root(), "sf0.01")
    con = _con(folder)
    rows = passenger_jobs.approx_group_median_impute(spark, folder)
    exact = passenger_jobs.impute_group_median(spark, folder)
    sizes = dict(
        con.execute(
            r"""SELECT nullif(regexp_extract(name, ' ([A-Za-z]+)\.', 1), '') AS t, count(age) FROM passenger_manifest
                WHERE NOT isnan(age) GROUP BY 1"""
        ).fetchall()
    )
    fills = {}
    for a, e in zip(rows.orderBy("passenger_id", "age").collect(), exact.orderBy("passenger_id", "age").collect()):
        assert a["passenger_id"] == e["passenger_id"] and a["title"] == e["title"]
        if a["age"] != e["age"]:
            fills.setdefault(a["title"], set()).add(a["age"])
    for title, values in fills.items():
        assert len(values) == 1
        if sizes.get(title, 0) >= 100:
            t = title.replace("'", "''")
            lo, hi = con.execute(
                f"""SELECT quantile_cont(a, 0.49), quantile_cont(a, 0.51) FROM (
                    SELECT CASE WHEN isnan(age) THEN NULL ELSE age END AS a FROM passenger_manifest
                    WHERE nullif(regexp_extract(name, ' ([A-Za-z]+)\\.', 1), '') = '{t}')"""
            ).fetchall()[0]
            assert lo <= next(iter(values)) <= hi
