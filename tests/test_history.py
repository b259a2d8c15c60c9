"""What was known when: fact histories and index totals after each batch."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from filingframe.operators import facts, history, membership, revenue
from filingframe.plans import jobs
from filingframe.sources.tables import Tables
from tests.compare import spark_rows
from tests.conftest import data_root
from tests.fixtures import dec, filings, numbers

DAY = lambda n: dt.datetime(2019, 1, 1) + dt.timedelta(days=n)


def stretches(spark, num, sub):
    rows = history.fact_history(history.dated_facts(numbers(spark, num), filings(spark, sub))).collect()
    return {(r.tag, r.known_from): (r.value, r.known_to) for r in rows}


def test_values_change_with_later_periods_only(spark):
    """Reported as 5, restated to 6 and back to 5; a late filing for an older period is ignored."""
    sub = [("a", 1, "10-Q", 20180331, "Q1", 1), ("b", 1, "10-Q", 20180630, "Q2", 2), ("late", 1, "10-Q", 20171231, "Q4", 3),
           ("c", 1, "10-Q", 20180930, "Q3", 4), ("d", 1, "10-Q", 20181231, "Q4", 5)]
    values = {"a": 5, "b": 6, "late": 99, "c": 5, "d": 5}
    assert stretches(spark, [(a, "A", 20180331, 1, v) for a, v in values.items()] * 2, sub) == {
        ("A", DAY(1)): (dec(5), DAY(2)), ("A", DAY(2)): (dec(6), DAY(4)), ("A", DAY(4)): (dec(5), None)}


def test_nulls_count_only_where_nothing_else_is_known(spark):
    sub = [("a", 1, "10-Q", 20180331, "Q1", 1), ("b", 1, "10-Q", 20180331, "Q1", 2), ("c", 1, "10-Q", 20180630, "Q2", 3),
           ("d", 1, "10-K", 20180930, "Q3", 4)]
    num = [("a", "A", 20180331, 1, None), ("b", "A", 20180331, 1, 4), ("b", "A", 20180331, 1, 3), ("c", "A", 20180331, 1, None),
           ("d", "A", 20180331, 4, 1)]
    assert stretches(spark, num, sub) == {
        ("A", DAY(1)): (None, DAY(2)), ("A", DAY(2)): (dec(4), DAY(3)), ("A", DAY(3)): (None, None)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_open_stretches_are_the_current_facts(spark, folder):
    path = os.path.join(data_root(), folder)
    current = jobs.fact_history(spark, path).filter("known_to is null and qtrs = 1").select("cik", "tag", "ddate", "value")
    assert spark_rows(current) == spark_rows(jobs.quarterly_facts_one_per_key(spark, path).select(current.columns))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_totals_after_a_batch_equal_a_run_over_its_filings(spark, folder):
    t = Tables(spark, os.path.join(data_root(), folder))
    vintages = jobs.index_revenue_vintages(spark, t.tables_dir).cache()
    batches = sorted(r.batch for r in t.sub.select("batch").distinct().collect())
    assert vintages.count() == 32 * len(batches)
    for batch in (*batches[3:-1:9], batches[-1]):
        sub = t.sub.filter(F.col("batch") <= batch)
        series = revenue.revenue_series(facts.quarterly_facts(t.num, sub), facts.annual_facts(t.num, sub), "clean")
        totals = membership.index_total(series, t.roster, spark, "clean")
        assert spark_rows(vintages.filter(F.col("batch") == batch).select(totals.columns)) == spark_rows(totals), batch
    known = {(r.batch, r.quarter_end): r.total_known for r in vintages.collect()}
    before = dict(zip(batches[1:], batches))
    assert all(r.revision == (known[r.batch, r.quarter_end] - known[before[r.batch], r.quarter_end]
                              if r.batch in before else None) for r in vintages.collect())
