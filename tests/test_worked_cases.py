"""Small worked cases for filings, statements, prices, trends, counts and checks; all rows are made up."""

from __future__ import annotations

import datetime as dt

import pytest

from filingframe.operators import explore, filings, prices, quality, statements, trends
from tests.fixtures import dec, numbers

D = dt.date
Q = [D(2018, 3, 31), D(2018, 6, 30), D(2018, 9, 30), D(2018, 12, 31), D(2019, 3, 31), D(2019, 6, 30)]


def table(spark, columns, rows):
    return spark.createDataFrame(rows, columns)


def found(df):
    return {tuple(r) for r in df.collect()}


# ---- filings ----

SUB = "adsh string, cik bigint, name string, sic int, form string, period int, filed int, batch string"


def test_lags_count_real_dates_only(spark):
    sub = table(spark, SUB, [("a", 1, "A", 1, "10-Q", 20180331, 20180410, "2018q2"), ("b", 1, "A", 1, "10-Q", 20180331, 20180430, "2018q2"),
                             ("c", 1, "A", 1, "10-Q", 20180331, 20180729, "2018q3"), ("d", 1, "A", 1, "10-Q", 20180331, 20180730, "2018q3"),
                             ("e", 1, "A", 1, "10-Q", 20180230, 20180430, "2018q2"), ("f", 1, "A", 1, "10-K", None, 20180430, "2018q2")])
    assert found(filings.filing_lag_by_form(sub)) == {("10-Q", 4, 10, 121, (10 + 30 + 120 + 121) / 4, 30)}
    assert {r.adsh for r in filings.late_filings(sub).collect()} == {"d"}
    assert {r.adsh: r.matches for r in filings.batch_labels(sub).collect()} == dict.fromkeys("abcdef", True)


def test_names_are_kept_exactly(spark):
    sub = table(spark, SUB, [("a", 1, "Acme ", 1, "10-Q", None, 20180101, "b"), ("b", 1, "ACME", 1, "10-Q", None, 20180301, "b"),
                             ("c", 1, "Acme ", 1, "10-Q", None, 20180201, "b")])
    assert found(filings.company_name_history(sub)) == {(1, "Acme ", 20180101, 20180201, 2), (1, "ACME", 20180301, 20180301, 1)}


def test_filings_without_numbers_count(spark):
    sub = table(spark, SUB, [("a", 1, "A", 1, "10-Q", None, 20180101, "b"), ("b", 1, "A", 1, "10-Q", None, 20180301, "b")])
    num = numbers(spark, [("a", "X", 20180331, 1, 1), ("a", "X", 20180331, 1, 1), ("other", "X", 20180331, 1, 1)])
    assert found(filings.filings_per_batch_form(sub, num)) == {("b", "10-Q", 2, 1, 2)}


def test_an_amendment_takes_the_last_original_before_it(spark):
    sub = table(spark, SUB, [("a", 1, "A", 1, "10-Q", 20180331, 20180501, "b"), ("b", 1, "A", 1, "10-Q", 20180331, 20180510, "b"),
                             ("m", 1, "A", 1, "10-Q/A", 20180331, 20180510, "b"), ("c", 1, "A", 1, "10-Q", 20180331, 20180601, "b"),
                             ("n", 1, "A", 1, "10-K/A", 20180331, 20180610, "b"), ("o", 2, "B", 1, "10-Q/A", 20180331, 20180401, "b")])
    assert {(r.adsh, r.original_adsh, r.lag_days) for r in filings.amendment_lag(sub).collect()} == {
        ("m", "b", 0), ("n", None, None), ("o", None, None)}


def test_calendars(spark):
    sub = table(spark, SUB, [("a", 1, "A", 1, "10-Q", 20180531, 1, "b"), ("b", 1, "A", 1, "10-Q", 20181001, 1, "b"),
                             ("c", 1, "A", 1, "10-Q", 20189999, 1, "b")])
    assert found(filings.period_calendar(sub)) == {(Q[1], 1, "2018q2"), (Q[2], 2, "2018q3"), (Q[3], 3, "2018q4")}
    ends = filings.previous_quarter_ends(sub).filter("adsh = 'a'")
    assert found(ends) == {("a", -3, D(2018, 2, 28)), ("a", -6, D(2017, 11, 30)), ("a", -9, D(2017, 8, 31))}


# ---- statements ----

PRE = "adsh string, report int, line int, stmt string, inpth int, tag string, version string, plabel string, negating int"


def test_income_statements_show_the_current_quarter(spark):
    sub = table(spark, SUB, [("a", 1, "A", 1, "10-Q", 20180331, 1, "b"), ("n", 1, "A", 1, "10-Q", None, 1, "b")])
    pre = table(spark, PRE, [(a, 4, n, stmt, 0, tag, "v", tag.lower(), 0) for a, n, stmt, tag in (
        ("a", 1, "IS", "Head"), ("a", 2, "IS", "Sales"), ("a", 1, "BS", "Sales"), ("n", 2, "IS", "Sales"))])
    num = numbers(spark, [("a", "Sales", 20180331, 1, 5), ("a", "Sales", 20170331, 1, 4), ("a", "Sales", 20180331, 2, 9),
                          ("n", "Sales", 20180331, 1, 7)])
    assert found(statements.income_statements(sub, pre, num)) == {("a", 4, 2, "sales", "Sales", dec(5))}
    assert statements.full_statements(pre, num).count() == 2 * 3 + 1


def test_the_first_filing_of_the_latest_period_is_shown(spark):
    sub = table(spark, SUB, [("b", 1, "A", 1, "10-Q", 20180331, 1, "b"), ("a", 1, "A", 1, "10-Q", 20180331, 1, "b"),
                             ("0", 1, "A", 1, "10-Q", 20171231, 1, "b"), ("00", 2, "B", 1, "10-Q", 20190331, 1, "b")])
    assert found(statements.first_filing(sub, 1)) == {("a",)}
    assert found(statements.first_filing(sub, 1, 20171231)) == {("0",)}


def test_member_lines_and_line_counts(spark):
    sub = table(spark, SUB, [("a", 1, "A", 1, "10-Q", 20180331, 1, "q"), ("b", 2, "B", 1, "10-Q", 20180331, 1, "q")])
    pre = table(spark, PRE, [("a", 1, 1, "IS", 0, "SalesREVENUENet", "v", "x", 0), ("a", 1, 2, "IS", 1, "Cost", "v", "Revenue", 0),
                             ("b", 1, 1, "IS", 0, "Revenues", "v", "y", 0)])
    roster = table(spark, "cik bigint, member_name string", [(1, "Member")])
    assert found(statements.member_lines(roster, sub, pre)) == {("Member", 1, 20180331, 1, "x", "SalesREVENUENet")}
    assert found(statements.statement_line_counts(pre, sub)) == {("q", "IS", 3, 2, 1)}


# ---- prices ----

def test_the_last_known_close_of_a_quarter_counts(spark):
    rows = [("A", D(2018, 3, 28), 10.0), ("A", D(2018, 3, 29), None), ("A", D(2018, 6, 29), 12.0), ("A", D(2018, 6, 29), 15.0),
            ("A", D(2018, 12, 31), 30.0), ("B", D(2018, 6, 1), 1.0)]
    table_ = table(spark, "symbol string, trade_date date, close double", rows)
    assert found(prices.quarter_end_closes(table_)) == {
        ("A", Q[0], D(2018, 3, 28), 10.0), ("A", Q[1], D(2018, 6, 29), 15.0), ("A", Q[3], D(2018, 12, 31), 30.0),
        ("B", Q[1], D(2018, 6, 1), 1.0)}
    assert found(prices.quarterly_price_returns(table_)) == {("A", Q[1], 10.0, 15.0, 0.5)}
    assert prices.close_series(table_, None, D(2018, 3, 29), D(2018, 6, 29)).count() == 4


# ---- trends ----

SERIES = "cik bigint, quarter_end date, tag string, period int, value decimal(38,4), is_derived boolean"


def series(spark, values):
    """Rows from {company: values per quarter}; "-" leaves a quarter out."""
    return table(spark, SERIES, [(cik, q, "Revenues", 1, dec(v), i == 3) for cik, own in values.items()
                                 for i, (q, v) in enumerate(zip(Q, own)) if v != "-"])


def test_four_quarters_must_be_there(spark):
    rows = series(spark, {1: [1, 2, 3, 4, 5], 2: [1, 2, "-", 4, 5], 3: [1, None, 3, 4]})
    assert found(trends.trailing_twelve_months(rows)) == {(1, Q[3], dec(10), 1), (1, Q[4], dec(14), 1), (3, Q[3], None, 1)}


def test_growth_needs_the_same_quarter_a_year_earlier(spark):
    rows = series(spark, {1: [2, 9, 9, 9, 3], 2: ["-", 1, 1, 1, 5], 3: [0, 1, 1, 1, 5], 4: [None, 1, 1, 1, 5]})
    assert {(r.cik, r.growth) for r in trends.yoy_growth(rows).collect()} == {(1, 0.5), (3, None), (4, None)}


def test_switches_skip_missing_quarters(spark):
    rows = table(spark, "cik bigint, quarter_end date, tag string", [(1, Q[0], "Revenues"), (1, Q[2], "SalesRevenueNet"),
                                                                    (1, Q[3], "SalesRevenueNet"), (2, Q[0], "Revenues")])
    assert found(trends.tag_switches(rows)) == {(1, Q[2], Q[0], "Revenues", "SalesRevenueNet")}
    assert found(trends.tag_usage(rows)) == {("Revenues", 1, 2, 2), ("SalesRevenueNet", 2, 1, 2)}


def test_sectors_follow_the_latest_filing(spark):
    sub = table(spark, SUB, [("a", 1, "A", 10, "10-Q", 1, 20180101, "b"), ("b", 1, "A", 20, "10-Q", 1, 20180201, "b"),
                             ("c", 2, "B", 20, "10-Q", 1, 20180101, "b")])
    rows = series(spark, {1: [5], 2: [None], 3: [7]})
    assert found(trends.sector_totals(rows, sub)) == {(20, Q[0], None, dec(5), 2), (None, Q[0], dec(7), dec(7), 1)}


def test_annual_totals_meet_their_quarters(spark):
    annual = table(spark, "cik bigint, quarter_end date, value decimal(28,4)", [(1, Q[3], dec(11)), (1, Q[4], dec(3)), (2, Q[3], dec(1))])
    rows = series(spark, {1: [1, 2, 3, 4], 2: ["-", 1]})
    assert found(trends.annual_reconciliation(annual, rows)) == {
        (1, Q[3], dec(11), 4, dec(10), dec(1)), (1, Q[4], dec(3), 3, None, None), (2, Q[3], dec(1), 1, None, None)}


def test_a_straight_line_is_continued(spark):
    (r,) = trends.trend_forecast(series(spark, {1: [10, 12, "-", 16, None, 20], 2: [1, 2]}), min_points=4).collect()
    assert (r.cik, r.n_points, r.next_quarter) == (1, 4, D(2019, 9, 30))
    assert (r.slope, r.intercept, r.forecast) == pytest.approx((2, 10, 22))


def test_margins_and_metric_series(spark):
    income = table(spark, "cik bigint, tag string, ddate int, period int, value decimal(28,4)",
                   [(1, "NetIncomeLoss", 20180228, 1, dec(9)), (1, "NetIncomeLoss", 20180331, 1, dec(2)),
                    (1, "NetIncomeLoss", 20180230, 1, dec(5)), (2, "NetIncomeLoss", 20180331, 1, dec(1)), (1, "Other", 20180331, 1, dec(8))])
    margins = trends.net_margin(series(spark, {1: [8, 1], 2: [0]}), trends.quarterly_net_income(income))
    assert {(r.cik, r.quarter_end, r.margin) for r in margins.collect()} == {(1, Q[0], 0.25), (2, Q[0], None)}
    roster = table(spark, "cik bigint", [(1,)])
    assert [(r.position, r.ddate) for r in trends.metric_series(income, roster, "NetIncomeLoss", Q[0]).orderBy("position").collect()] == [
        (1, 20180228), (2, 20180331)]


def test_balance_sheets_show_the_latest_period(spark):
    sub = table(spark, SUB, [("a", 1, "A", 1, "10-Q", 20180331, 1, "b"), ("b", 1, "A", 1, "10-K", 20181231, 1, "b"),
                             ("c", 1, "A", 1, "10-K/A", 20191231, 1, "b")])
    num = numbers(spark, [("a", "Assets", 20180331, 0, 5), ("b", "Assets", 20180331, 0, 4), ("b", "Assets", 20180331, 0, 3),
                          ("c", "Assets", 20180331, 0, 99), ("a", "Liabilities", 20180331, 0, None), ("b", "Assets", 20181231, 0, 7, "USD", "Child"),
                          ("b", "Cash", 20181231, 0, 1)])
    assert found(trends.balance_sheet_snapshot(num, sub)) == {(1, 20180331, dec(4), None, None)}


# ---- counts and checks ----

def test_rows_with_nulls_are_counted_as_distinct(spark):
    rows = table(spark, "a int, batch string", [(1, "x"), (1, "y"), (None, "x"), (None, "x")])
    assert found(explore.table_counts("t", rows, ("batch",))) == {("t", 4, 3, 2)}
    assert found(explore.distinct_row_count(rows)) == {(3,)} and found(explore.row_count(rows)) == {(4,)}


def test_concepts_are_searched_by_exact_text(spark):
    tags = table(spark, "tag string, version string, abstract int, batch string", [
        ("Revenues", "us-gaap/2018", 0, "a"), ("Revenues", "us-gaap/2018", 0, "b"), ("RevenueHead", "us-gaap/2018", 1, "a"),
        ("revenues", "us-gaap/2018", 0, "a"), ("Revenues", "us-gaap/2017", 0, "a"), ("Revenues", "own", 0, "a")])
    assert found(explore.search_tags(tags).select("tag", "batch")) == {("Revenues", "a"), ("Revenues", "b")}
    assert found(explore.tag_stats(tags)) == {(6, 5, 5)}


def test_the_first_failed_check_is_the_reason(spark):
    """A line without a filing stays an orphan however often it comes; a good line repeats once."""
    sub = table(spark, SUB, [("a", 1, "A", 1, "10-Q", 20180331, 1, "q")])
    num = numbers(spark, [("a", "X", 20180331, 1, 1), ("a", "X", 20180331, 1, 1), ("a", "X", 20180331, 1, None), ("z", "X", 20180230, 9, 1),
                          ("z", "X", 20180230, 9, 1), ("a", "Y", 20180230, 9, 1), ("a", "Z", 20180331, 5, 1), ("a", "Z", 20180331, 0, 1)])
    reasons = [(r.adsh, r.tag, r.reason) for r in quality.validate_facts(num, sub).collect()]
    assert sorted(reasons, key=str) == sorted([("a", "X", None), ("a", "X", "repeat"), ("a", "X", None), ("z", "X", "orphan"), ("z", "X", "orphan"),
                                               ("a", "Y", "bad_ddate"), ("a", "Z", "bad_qtrs"), ("a", "Z", None)], key=str)
    assert found(quality.duplicate_fact_report(num, sub)) == {("q", 6, 5, 1, 1), (None, 2, 1, 1, 1)}
