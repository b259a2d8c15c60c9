"""Roster spells, point-in-time membership and index totals on the worked cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from filingframe.operators import membership, revenue
from tests.fixtures import FACTS

D = dt.date
START, END = D(2014, 12, 31), D(2015, 9, 30)
DATES = (D(2014, 12, 31), D(2015, 3, 31), D(2015, 6, 30))
ROSTER = "cik bigint, member_name string, start_text string, end_text string"
# Made-up roster spells and revenue for the test.
SPELLS = [(1, "One", "1/1/2010", "3/31/2015"), (2, "Two", "3/31/2015", "12/31/2020"),
          (3, "Three", "1/1/2010", None)]
REVENUE = {1: 10, 2: 20, 3: 40}


def series(spark, null_at=None):
    rows = [(c, d, "Revenues", 20200101, None if (c, d) == null_at else Decimal(v), False)
            for c, v in REVENUE.items() for d in DATES]
    return spark.createDataFrame(
        rows, "cik bigint, quarter_end date, tag string, period int, value decimal(38,4), "
              "is_derived boolean")


def totals(df):
    return [None if r["total"] is None else int(r["total"]) for r in df.orderBy("quarter_end").collect()]


def test_totals_by_quarter(spark):
    roster = spark.createDataFrame(SPELLS, ROSTER)
    for mode in ("study", "clean"):
        out = membership.index_total(series(spark), roster, spark, mode, START, END)
        assert totals(out) == [10, 30, 20, 0]
        assert [r["n_facts"] for r in out.orderBy("quarter_end").collect()] == [1, 2, 1, 0]


def test_null_value_makes_total_null(spark):
    roster = spark.createDataFrame(SPELLS, ROSTER)
    out = membership.index_total(series(spark, (2, D(2015, 6, 30))), roster, spark, "clean",
                                 START, END)
    assert totals(out) == [10, 30, None, 0]
    row = out.filter("quarter_end = date'2015-06-30'").first()
    assert (row["total_known"], row["n_null"]) == (Decimal(0), 1)


def test_second_spell_doubles_in_study_mode(spark):
    roster = spark.createDataFrame(SPELLS + [(1, "One", "1/1/2000", "12/31/2001")], ROSTER)
    rows = [(c, "CO", "Revenues", int(d.strftime("%Y%m%d")), Decimal(v), 20200101, None)
            for c, v in REVENUE.items() for d in DATES]
    quarterly = spark.createDataFrame(rows, FACTS)
    annual = spark.createDataFrame([], FACTS)
    ref = membership.member_revenue_series(quarterly, annual, roster)
    assert totals(membership.index_total(ref, roster, spark, "study", START, END)) == [
        20, 40, 20, 0]
    clean = revenue.revenue_series(quarterly, annual, "clean")
    assert totals(membership.index_total(clean, roster, spark, "clean", START, END)) == [
        10, 30, 20, 0]


def test_spell_quarters_are_inclusive_and_skip_bad_dates(spark):
    roster = spark.createDataFrame([(1, "A", "3/31/2015", "6/30/2015"), (2, "B", "n/a", "1/1/2020"),
                                    (3, "C", "4/1/2015", "6/29/2015")], ROSTER)
    got = sorted((r["cik"], r["quarter_end"]) for r in
                 membership.spell_quarters(roster, START, END).collect())
    assert got == [(1, D(2015, 3, 31)), (1, D(2015, 6, 30))]


def test_patch_roster(spark):
    roster = spark.createDataFrame(SPELLS, ROSTER)
    out = {r["cik"]: r["end_date"] for r in
           membership.patch_roster(roster, 3, "end_date", D(2015, 3, 19)).collect()}
    assert out == {1: D(2015, 3, 31), 2: D(2020, 12, 31), 3: D(2015, 3, 19)}
