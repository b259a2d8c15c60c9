"""Revenue by true calendar quarter.

Over a third of the companies end their fiscal quarters in other months, so a quarter that
ends in January lies mostly in the year before. Each fiscal quarter is spread over the
calendar quarters it overlaps, by days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingframe.functions.dates import parse_compact_date, quarter_from_index, quarter_index
from filingframe.operators.membership import ANALYSIS_END, ANALYSIS_START, quarter_calendar, spell_quarters
from filingframe.operators.revenue import annual_revenue_rows, derive_quarters, preferred_revenue_rows


def dated_revenue(quarterly: DataFrame, annual: DataFrame) -> DataFrame:
    """The clean revenue series with the day each fiscal quarter ends: cik, last_day, value.

    A derived quarter ends with the fiscal year that it was derived from.
    """
    reported, years = preferred_revenue_rows(quarterly, "clean"), annual_revenue_rows(annual, "clean")
    derived = derive_quarters(reported, years, "clean").join(
        years.select("cik", "quarter_end", "ddate"), ["cik", "quarter_end"])
    columns = "cik", parse_compact_date("ddate").alias("last_day"), F.col("value").cast("double").alias("value")
    return reported.select(*columns).unionByName(derived.select(*columns)).filter("value is not null")


def calendar_revenue(series: DataFrame) -> DataFrame:
    """Each company's revenue per calendar quarter, with the days that its fiscal quarters cover.

    A fiscal quarter starts the day after the date three months before its last day; a last
    day of a month counts as such three months earlier too. Its value is spread evenly over
    its days, so a company's total stays the same.
    """
    last = F.col("last_day")
    before = F.when(last == F.last_day(last), F.last_day(F.add_months(last, -3))).otherwise(F.add_months(last, -3))
    spread = series.withColumn("before", before).withColumn(
        "qi", F.explode(F.sequence(quarter_index(F.date_add("before", 1)), quarter_index(last)))).withColumn(
        "quarter_end", quarter_from_index("qi"))
    start = F.greatest("before", quarter_from_index(F.col("qi") - 1))
    days = F.datediff(F.least("last_day", "quarter_end"), start)
    return spread.withColumn("days", days).groupBy("cik", "quarter_end").agg(
        F.sum(F.col("value") * F.col("days") / F.datediff("last_day", "before")).alias("revenue"),
        F.sum("days").alias("covered_days"))


def calendar_index_revenue(per_company: DataFrame, roster: DataFrame, start: dt.date = ANALYSIS_START,
                           end: dt.date = ANALYSIS_END) -> DataFrame:
    """Revenue of the index members per calendar quarter, each member once."""
    members = spell_quarters(roster, start, end).distinct()
    totals = per_company.join(members, ["cik", "quarter_end"], "left_semi").groupBy("quarter_end").agg(
        F.sum("revenue").alias("revenue"), F.count("*").alias("companies"), F.sum("covered_days").alias("covered_days"))
    return quarter_calendar(per_company.sparkSession, start, end).join(totals, "quarter_end", "left").fillna(0)
