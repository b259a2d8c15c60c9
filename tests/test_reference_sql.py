"""Every job with reference SQL returns the rows its SQL returns, on clean and odd tables."""

from __future__ import annotations

import os

import pytest

from filingframe.plans import jobs
from filingframe.plans.sql import reference_sql
from tests.compare import diff, duck_connection, duck_rows, spark_rows
from tests.conftest import data_root

SQL = reference_sql()
FOLDERS = ("sf0.01", "odd")


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    return os.path.join(data_root(), request.param)


@pytest.fixture(scope="module")
def duck(folder):
    return duck_connection(folder)


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, folder, duck, name):
    result = getattr(jobs, name)(spark, folder)
    s_cols, s_rows = spark_rows(result)
    d_cols, d_rows = duck_rows(duck, SQL[name])
    assert s_cols == d_cols
    only_spark, only_sql = diff(s_rows, d_rows)
    assert s_rows == d_rows, f"{name}: spark-only {only_spark} sql-only {only_sql}"
    assert sum(s_rows.values()) == sum(d_rows.values())
