"""Reports that save what they build on: index revenue end to end, and revenue in the wrong unit.

Each stage is saved as a named table and the next stage reads the saved table. A rerun saves
a new version of each, which then counts, so nothing is appended and a lost executor
costs at most the current stage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from filingframe.operators import facts, membership, scale_errors
from filingframe.plans.saved import save_table
from filingframe.session import fresh_dir
from filingframe.sources.tables import save_and_reload


def index_revenue_report(spark: SparkSession, num: DataFrame, sub: DataFrame,
                         roster: DataFrame, root: str | None = None,
                         start: dt.date = membership.ANALYSIS_START,
                         end: dt.date = membership.ANALYSIS_END) -> DataFrame:
    """Save current facts, the parsed roster and the members' revenue series; return the totals."""
    quarterly = save_table(facts.quarterly_facts(num, sub), "quarterly_facts", root)
    annual = save_table(facts.annual_facts(num, sub), "annual_facts", root)
    parsed = save_table(membership.parse_roster(roster), "parsed_roster", root)
    series = save_table(membership.member_revenue_series(quarterly, annual, parsed), "member_revenue_series", root)
    totals = membership.index_total(series, parsed, spark, "study", start, end)
    return save_table(totals, "index_revenue_totals", root)


def revenue_scale_errors(num: DataFrame, sub: DataFrame, root: str | None = None) -> DataFrame:
    """Revenue filed in the wrong unit; saves `corrected_revenue_series`, rebuilt from corrected values."""
    judged = save_and_reload(scale_errors.with_powers(scale_errors.revenue_amounts(
        facts.quarterly_facts(num, sub), facts.annual_facts(num, sub))), fresh_dir(num.sparkSession, "judged_revenue"))
    save_table(scale_errors.corrected_series(judged), "corrected_revenue_series", root)
    return scale_errors.scale_errors(judged)
