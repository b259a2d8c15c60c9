"""Subtotals of statements on a small worked case."""

from __future__ import annotations

from filingframe.operators import subtotals
from filingframe.session import settings
from tests.fixtures import filings, numbers

PRE = "adsh string, report int, line int, inpth int, tag string, version string, negating int"


def places(spark, lines, values):
    """Lines as (filing, line, tag[, negating]) of report 2; values as (filing, tag, amount)."""
    pre = spark.createDataFrame([(a, 2, n, 0, tag, "us-gaap/2018", *(sign or [0])) for a, n, tag, *sign in lines], PRE)
    sub = filings(spark, [(a, cik, "10-K", 20181231, "FY", 0) for a, cik in (("a", 1), ("b", 1), ("c", 2))])
    num = numbers(spark, [(a, tag, 20181231, 4, v) for a, tag, v in values])
    rows = subtotals.statement_subtotals(subtotals.statement_columns(pre, num, sub)).collect()
    return {(r.adsh, r.line, r.first_line): ("+".join(r.parts), r.total_tag, int(r.amount), int(r.difference)) for r in rows}


def test_a_rule_of_one_filing_is_held_against_the_others(spark):
    """Filing b of the same company is off by 4; company 2 has no rule."""
    shape = [(1, "Head"), (2, "Sales"), (3, "Fees"), (4, "Empty"), (7, "Total")]
    lines = [(a, n, tag) for a in "abc" for n, tag in shape] + [("a", 2, "Sales")]
    values = [("a", "Head", 1), ("a", "Sales", 10), ("a", "Fees", 5), ("a", "Fees", 3), ("a", "Total", 15),
              ("b", "Head", 2), ("b", "Sales", 20), ("b", "Fees", 6), ("b", "Total", 30), ("c", "Sales", 1), ("c", "Fees", 1),
              ("c", "Total", 3), ("c", "Empty", None)]
    assert places(spark, lines, values) == {("a", 7, 2): ("Sales+Fees", "Total", 15, 0), ("b", 7, 2): ("Sales+Fees", "Total", 30, 4)}


def test_signs_zero_totals_and_single_lines(spark):
    """Costs are shown with the sign flipped; a total of 0 and a lone equal line make no rule."""
    lines = [("a", 1, "Sales"), ("a", 2, "Costs", 1), ("a", 3, "Profit"), ("a", 4, "Again"), ("b", 1, "X"), ("b", 2, "Y"), ("b", 3, "Z")]
    values = [("a", "Sales", 10), ("a", "Costs", 4), ("a", "Profit", 6), ("a", "Again", 6), ("b", "X", 1), ("b", "Y", -1), ("b", "Z", 0)]
    assert places(spark, lines, values) == {("a", 3, 1): ("Sales+Costs", "Profit", 6, 0)}


def test_lines_and_numbers_are_dealt_out_once(spark):
    """Each table moves once, by filing; amounts, sums and columns are built where the rows are then."""
    pre = spark.createDataFrame([("a", 2, 1, 0, "Sales", "us-gaap/2018", 0)], PRE)
    sub, num = filings(spark, [("a", 1, "10-K", 20181231, "FY", 0)]), numbers(spark, [("a", "Sales", 20181231, 4, 1)])
    with settings(spark, {"spark.sql.requireAllClusterKeysForCoPartition": "false",
                          "spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = subtotals.statement_columns(pre, num, sub)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(adsh") == plan.count("Exchange ") == 3
