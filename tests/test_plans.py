"""Plan checks: built-in expressions only, filters at the scan, pruned columns."""

from __future__ import annotations

import os

import pytest

from tabprep.operators import outliers, profile
from tabprep.plans import application_jobs, passenger_jobs

from conftest import data_root

# Python evaluation, and joins that pair every row with every row.
PYTHON_NODES = (
    "BatchEvalPython",
    "ArrowEvalPython",
    "PythonUDF",
    "MapInPandas",
    "FlatMapGroupsInPandas",
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _jobs():
    for module in (passenger_jobs, application_jobs):
        for name in sorted(dir(module)):
            if name.endswith("_SQL") and not name.startswith("_"):
                yield module, name[: -len("_SQL")].lower()


@pytest.mark.parametrize("module,job", list(_jobs()), ids=[j for _, j in _jobs()])
def test_no_python_in_plans(spark, module, job):
    folder = os.path.join(data_root(), "sf0.001")
    plan = _plan(getattr(module, job)(spark, folder))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_outlier_filter_reaches_the_scan(spark):
    folder = os.path.join(data_root(), "sf0.001")
    plan = _plan(passenger_jobs.outlier_rows(spark, folder))
    assert "PushedFilters: [Or(LessThan(age" in plan


def _jobs_run(spark, action) -> int:
    import uuid

    sc = spark.sparkContext
    group = f"count-{uuid.uuid4().hex}"
    sc.setJobGroup(group, "job count check")
    # Adaptive execution submits stages as jobs of their own, more or fewer by their timing.
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        action()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        sc.setLocalProperty("spark.jobGroup.id", None)
    return len(sc.statusTracker().getJobIdsForGroup(group))


@pytest.mark.parametrize(
    "report",
    [
        lambda df: profile.column_profile(df).collect(),
        lambda df: profile.missing_summary(df).collect(),
        lambda df: outliers.outlier_fences(df).collect(),
        lambda df: profile.numeric_summary(df, df.columns).collect(),
    ],
    ids=["column_profile", "missing_summary", "outlier_fences", "numeric_summary"],
)
def test_job_count_does_not_grow_with_columns(spark, report):
    rows = [tuple(float((i * (c + 3)) % 17) for c in range(40)) for i in range(200)]
    wide = spark.createDataFrame(rows, ", ".join(f"c{c} double" for c in range(40)))
    narrow = wide.select(*[f"c{c}" for c in range(4)])
    few = _jobs_run(spark, lambda: report(narrow))
    many = _jobs_run(spark, lambda: report(wide))
    assert few > 0 and many == few


def test_two_column_job_reads_two_columns(spark):
    folder = os.path.join(data_root(), "sf0.001")
    plan = _plan(application_jobs.cap_outliers(spark, folder))
    assert "ReadSchema: struct<application_id:bigint,income_total:double>" in plan
