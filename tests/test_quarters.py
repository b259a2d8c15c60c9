"""Single-quarter values and the company panel on small worked cases."""

from __future__ import annotations

import datetime as dt

from filingframe.operators import quarters
from tests.fixtures import dec, filings, numbers

Q1, Q2, Q3, Q4 = (dt.date(2018, m, d) for m, d in ((3, 31), (6, 30), (9, 30), (12, 31)))


def singles(spark, num, sub=None):
    sub = sub or [("q", 1, "10-Q", 20180930, "Q3", 0), ("k", 1, "10-K", 20181231, "FY", 90)]
    rows = quarters.single_quarter_values(quarters.money_amounts(numbers(spark, num), filings(spark, sub))).collect()
    assert len({(r.cik, r.tag, r.uom, r.quarter_end) for r in rows}) == len(rows)
    return {(r.tag, r.uom, r.quarter_end): (r.value, r.span) for r in rows}


def test_year_to_date_amounts_become_quarters(spark):
    """A cash flow reported from the start of the year: 10, 25, 45 and 30 for the whole year."""
    assert singles(spark, [("q", "Cash", 20180331, 1, 10), ("q", "Cash", 20180630, 2, 25), ("q", "Cash", 20180930, 3, 45),
                           ("k", "Cash", 20181231, 4, 30)]) == {
        ("Cash", "USD", Q1): (dec(10), 1), ("Cash", "USD", Q2): (dec(15), 2), ("Cash", "USD", Q3): (dec(20), 3),
        ("Cash", "USD", Q4): (dec(-15), 4)}


def test_reported_values_and_the_shortest_span_win(spark):
    assert singles(spark, [("q", "A", 20180331, 1, 10), ("q", "A", 20180630, 2, 25), ("q", "A", 20180630, 1, 14),
                           ("q", "B", 20180331, 1, 1), ("q", "B", 20180331, 2, 5), ("q", "B", 20180630, 2, 4),
                           ("q", "B", 20180630, 3, 9)]) == {
        ("A", "USD", Q1): (dec(10), 1), ("A", "USD", Q2): (dec(14), 1),
        ("B", "USD", Q1): (dec(1), 1), ("B", "USD", Q2): (dec(3), 2)}


def test_a_gap_or_a_derived_value_gives_no_difference(spark):
    """Nothing over two quarters ends in June, and the derived June value doesn't stand in for it."""
    assert singles(spark, [("q", "A", 20180331, 2, 10), ("q", "A", 20180930, 3, 30), ("k", "A", 20181231, 2, 50),
                           ("q", "B", 20180331, 1, 1), ("q", "B", 20180630, 2, 3), ("q", "B", 20180930, 2, 5)]) == {
        ("B", "USD", Q1): (dec(1), 1), ("B", "USD", Q2): (dec(2), 2)}


def test_the_greatest_date_then_period_then_value_counts(spark):
    sub = [("a", 1, "10-Q", 20180331, "Q1", 0), ("b", 1, "10-Q", 20190331, "Q1", 400)]
    assert singles(spark, [("b", "A", 20180131, 1, 9), ("a", "A", 20180331, 1, 7), ("b", "A", 20180331, 1, 5),
                           ("b", "A", 20180331, 1, 6)], sub) == {("A", "USD", Q1): (dec(6), 1)}


def test_only_own_money_amounts_of_regular_reports_count(spark):
    sub = [("q", 1, "10-Q", 20180331, "Q1", 0), ("x", 1, "10-Q/A", 20180331, "Q1", 0), ("n", 1, "10-Q", None, "Q1", 0)]
    assert singles(spark, [("q", "Shares", 20180331, 1, 1, "shares"), ("q", "Per", 20180331, 1, 1, "USD/shares"),
                           ("q", "Sub", 20180331, 1, 1, "USD", "Child"), ("q", "Null", 20180331, 1, None),
                           ("q", "Date", 20180230, 1, 1), ("q", "Year", 20180331, 4, 1), ("x", "Form", 20180331, 1, 1),
                           ("n", "Period", 20180331, 1, 1), ("q", "Euro", 20180331, 1, 1, "EUR"),
                           ("q", "Euro", 20180331, 1, 2, "USD")], sub) == {
        ("Euro", "EUR", Q1): (dec(1), 1), ("Euro", "USD", Q1): (dec(2), 1)}


def test_panel_keeps_every_company_and_quarter(spark):
    revenue = spark.createDataFrame([(1, Q1, dec(100)), (2, Q1, None)], "cik bigint, quarter_end date, value decimal(38,4)")
    flows = spark.createDataFrame(
        [(1, "ProfitLoss", "USD", Q1, dec(7)), (1, "NetIncomeLoss", "USD", Q1, dec(6)), (1, "ProfitLoss", "USD", Q2, dec(8)),
         (3, "ProfitLoss", "EUR", Q1, dec(1)), (3, "Other", "USD", Q1, dec(1)),
         (3, "NetCashProvidedByUsedInFinancingActivities", "USD", Q2, dec(-4))],
        "cik bigint, tag string, uom string, quarter_end date, value decimal(38,4)")
    balances = spark.createDataFrame(
        [(1, 20180131, dec(50), dec(20), dec(30)), (1, 20180331, dec(60), None, dec(35)), (4, 20180230, dec(1), None, None),
         (4, 20180430, dec(2), None, None)],
        "cik bigint, ddate int, assets decimal(28,4), liabilities decimal(28,4), equity decimal(28,4)")
    panel = quarters.company_quarter_panel(revenue, flows, balances)
    assert panel.columns == ["cik", "quarter_end", "revenue", "net_income", "operating_cash_flow", "investing_cash_flow",
                             "financing_cash_flow", "assets", "liabilities", "equity"]
    assert {(r[0], r[1]): tuple(None if x is None else int(x) for x in r[2:]) for r in panel.collect()} == {
        (1, Q1): (100, 6, None, None, None, 60, None, 35), (1, Q2): (None, 8, *[None] * 6), (2, Q1): (None,) * 8,
        (3, Q2): (None, None, None, None, -4, None, None, None), (4, Q2): (*[None] * 5, 2, None, None)}
