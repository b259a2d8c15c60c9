"""Plan shape of every batch job: no Cartesian products, no Python rows, partitioned windows."""

from __future__ import annotations

import inspect
import os
import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from filingframe.plans import jobs
from tests.conftest import data_root

BATCH_JOBS = sorted(
    name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if fn.__module__ == jobs.__name__ and not name.startswith("_")
    and list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"]
    and name not in ("quarterly_facts", "annual_facts", "validate_facts", "index_revenue_report", "saved_index_totals"))


def unpartitioned_windows(plan: str) -> list[str]:
    """Windows that gather all rows: after their functions comes at most a sort order, no keys."""
    found = [x.lstrip(" :+-*()0123456789") for x in plan.splitlines()]
    return [x for x in found if x.startswith("Window [") and (
        "], [" not in x or x.count("], [") == 1 and re.search(r"(ASC|DESC) NULLS \w+\]$", x))]


def test_an_unpartitioned_window_is_noticed(spark):
    def plan(window):
        df = spark.range(9).withColumn("b", F.col("id") % 2).withColumn("n", F.row_number().over(window))
        return df._jdf.queryExecution().executedPlan().toString()

    assert unpartitioned_windows(plan(Window.orderBy("id")))
    assert not unpartitioned_windows(plan(Window.partitionBy("b").orderBy("id")))


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_plan_shape(spark, name):
    df = getattr(jobs, name)(spark, os.path.join(data_root(), "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    for banned in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
                   "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert banned not in plan, f"{name} plans {banned}"
    assert not unpartitioned_windows(plan), name
