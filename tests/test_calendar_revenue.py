"""Revenue spread over calendar quarters."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from filingframe.operators import calendar_revenue
from filingframe.plans import jobs
from filingframe.plans.saved import open_table
from tests.conftest import data_root

D = dt.date


def spread(spark, rows):
    series = spark.createDataFrame(rows, "cik bigint, last_day date, value double")
    return {(r.cik, r.quarter_end): (r.revenue, r.covered_days) for r in calendar_revenue.calendar_revenue(series).collect()}


def test_a_fiscal_quarter_is_spread_by_days(spark):
    """November to January has 92 days, 61 of them in the old year."""
    assert spread(spark, [(1, D(2015, 1, 31), 92.0), (2, D(2015, 3, 31), 7.0), (3, D(2015, 5, 30), 92.0), (4, D(2015, 2, 28), 90.0)]) == {
        (1, D(2014, 12, 31)): (61, 61), (1, D(2015, 3, 31)): (31, 31), (2, D(2015, 3, 31)): (7, 90),
        (3, D(2015, 3, 31)): (31 * 92 / 91, 31), (3, D(2015, 6, 30)): (60 * 92 / 91, 60),
        (4, D(2014, 12, 31)): (31, 31), (4, D(2015, 3, 31)): (59, 59)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_company_totals_are_preserved(spark, folder):
    path = os.path.join(data_root(), folder)
    totals = jobs.calendar_index_revenue(spark, path)
    assert totals.columns == ["quarter_end", "revenue", "companies", "covered_days"] and totals.count() == 32
    spread = {r[0]: r[1] for r in open_table(spark, "calendar_revenue").groupBy("cik").sum("revenue").collect()}
    series = {r[0]: float(r[1]) for r in jobs.revenue_series_clean(spark, path).filter("value is not null").groupBy("cik").sum("value").collect()}
    assert spread == pytest.approx(series)
