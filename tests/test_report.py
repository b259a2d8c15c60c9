"""The end-to-end index report saves its stages and a rerun replaces them."""

from __future__ import annotations

import os
from collections import Counter

from filingframe.plans import jobs
from filingframe.plans.saved import open_table
from tests.conftest import data_root

STAGES = ("quarterly_facts", "annual_facts", "parsed_roster", "member_revenue_series",
          "index_revenue_totals")


def snapshot(spark, out):
    return {s: Counter(tuple(r) for r in open_table(spark, s, out).collect())
            for s in STAGES}


def test_rerun_gives_same_tables(spark, scratch):
    tables = os.path.join(data_root(), "odd")
    first = Counter(tuple(r) for r in jobs.index_revenue_report(spark, tables, scratch).collect())
    saved = snapshot(spark, scratch)
    second = Counter(tuple(r) for r in jobs.index_revenue_report(spark, tables, scratch).collect())
    assert first == second and sum(first.values()) == 32
    assert snapshot(spark, scratch) == saved
    direct = Counter(tuple(r) for r in jobs.index_revenue_totals(spark, tables).collect())
    assert direct == first
