"""Each job with a SQL statement of its result matches that SQL run by DuckDB."""

from __future__ import annotations

import os

import pytest

from tabprep.plans import application_jobs, manifest_jobs, model_jobs, passenger_jobs, stream_jobs

from conftest import data_root
from oracle import assert_matches


def _pairs(module):
    for name in sorted(dir(module)):
        if name.endswith("_SQL") and not name.startswith("_"):
            yield module, name[: -len("_SQL")].lower(), getattr(module, name)


CASES = [
    case
    for module in (passenger_jobs, application_jobs, model_jobs, manifest_jobs, stream_jobs)
    for case in _pairs(module)
]
FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder_name", FOLDERS)
@pytest.mark.parametrize("module,job,sql", CASES, ids=[c[1] for c in CASES])
def test_job_matches_sql(spark, module, job, sql, folder_name):
    folder = os.path.join(data_root(), folder_name)
    if not os.path.isdir(folder):
        pytest.skip(f"no {folder_name} folder")
    assert_matches(getattr(module, job)(spark, folder), folder, sql)
