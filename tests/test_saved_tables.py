"""Saved current facts are opened by name in later sessions; small cases of look-ups and estimates."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from filingframe.__main__ import job_options
from filingframe.plans import jobs
from tests.conftest import data_root


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_saving_again_leaves_earlier_results_readable(spark):
    tables = os.path.join(data_root(), "odd")
    first = jobs.quarterly_facts(spark, tables)
    n = first.count()
    jobs.quarterly_facts(spark, os.path.join(data_root(), "sf0.001"))
    assert first.count() == n


def test_correcting_an_absent_company_changes_nothing(spark):
    tables = os.path.join(data_root(), "sf0.01")
    assert rows(jobs.corrected_index_totals(spark, tables, cik=-1)) == rows(jobs.index_revenue_totals(spark, tables))
    corrected = {r.quarter_end: r.n_facts for r in jobs.corrected_index_totals(spark, tables).collect()}
    before = {r.quarter_end: r.n_facts for r in jobs.index_revenue_totals(spark, tables).collect()}
    changed = {q for q in before if before[q] != corrected[q]}
    assert changed and min(changed) > dt.date(2015, 3, 19)


def test_companies_are_found_by_part_of_their_name(spark):
    tables = os.path.join(data_root(), "sf0.01")
    sub = spark.read.parquet(f"{tables}/sub.parquet")
    want = {r.cik for r in sub.collect() if "HOLDINGS" in r.name}
    assert want and {r[0] for r in jobs.find_companies(spark, tables, "HOLDINGS").collect()} == want


def test_estimated_concept_counts_are_within_five_percent(spark):
    tables = os.path.join(data_root(), "sf0.01")
    num, sub = (spark.read.parquet(f"{tables}/{n}.parquet") for n in ("num", "sub"))
    exact = dict(num.join(sub, "adsh").groupBy("batch").agg(F.countDistinct("tag")).collect())
    for r in jobs.approx_distinct_tags_per_batch(spark, tables).collect():
        assert r.approx_tags == pytest.approx(exact[r.batch], rel=0.05)


def test_job_options_from_the_command_line():
    assert job_options(jobs.corrected_index_totals, ["cik=5", "end_date=2014-01-31"]) == {
        "cik": 5, "end_date": dt.date(2014, 1, 31)}
    with pytest.raises(SystemExit):
        job_options(jobs.late_filings, ["spark=1"])
