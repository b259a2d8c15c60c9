"""Concepts that serve as revenue: held-out companies, and made-up ones with a rare concept."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from filingframe.operators import facts, synonyms
from filingframe.sources.tables import Tables
from tests.conftest import data_root
from tests.fixtures import filings, numbers


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_held_out_revenue_is_predicted(spark, folder):
    t = Tables(spark, os.path.join(data_root(), folder))
    quarterly = facts.quarterly_facts(t.num, t.sub)
    held_out = F.abs(F.xxhash64("cik")) % 3 == 0
    values, revenue = synonyms.money_values(quarterly, t.num), synonyms.reported_revenue(quarterly)
    rules = synonyms.revenue_rules(values.filter(~held_out), revenue.filter(~held_out))
    assert ["CostOfRevenue", "GrossProfit"] in [r.parts for r in rules.collect()]
    scored = synonyms.estimated_revenue(values.filter(held_out), rules).join(revenue, ["cik", "ddate"])
    off = F.abs(F.col("estimate") - F.col("revenue")) > 0.05 * F.abs("revenue")
    n, wrong = scored.agg(F.count("*"), F.count(F.when(off, 1))).first()
    # The parts add up to the reported revenue in most but not all rows.
    assert n >= 20 and wrong <= 0.2 * n


def test_companies_without_revenue_get_their_parts(spark):
    t = Tables(spark, os.path.join(data_root(), "odd"))
    quarterly = facts.quarterly_facts(t.num, t.sub)
    rows = synonyms.revenue_synonyms(quarterly, t.num).collect()
    assert rows and all(r.share >= 0.5 and r.n_quarters > 0 for r in rows)
    assert "GrossProfit" in {tag for r in rows for tag in r.parts}


def test_a_concept_of_few_companies_is_found(spark):
    """Of 40 companies two report premiums beside revenue, and a third reports premiums only."""
    sub, num = [], []
    for cik in range(1, 41):
        sub.append((f"f{cik}", cik, "10-K", 20181231, "FY", 0))
        for i, day in enumerate((20180331, 20180630, 20180930)):
            revenue = 1000 * cik + 7 * i
            num += [(f"f{cik}", "Revenues", day, 1, revenue)] if cik != 3 else []
            num += [(f"f{cik}", "Premiums", day, 1, revenue)] if cik <= 3 else [(f"f{cik}", "Costs", day, 1, 600 + i)]
            num += [(f"f{cik}", "Noise", day, 1, 13 * cik + i), (f"f{cik}", "Zero", day, 1, 0)]
    quarterly = facts.quarterly_facts(numbers(spark, num), filings(spark, sub))
    (row,) = synonyms.revenue_synonyms(quarterly, numbers(spark, num)).collect()
    assert tuple(row) == (3, ["Premiums"], 1.0, 6, 3)
