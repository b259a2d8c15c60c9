"""Index membership: roster spells, point-in-time joins and index totals.

A roster row is one spell of membership with inclusive start and end dates.
Instead of testing every spell against every quarter, each spell is expanded
into exactly the calendar quarter ends it covers within the analysis range,
``explode(sequence(first, last))`` over quarter indexes, so the point-in-time
join to the facts is an equi-join on (cik, quarter_end).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filingframe.functions.aggregates import known_sum, null_count, strict_sum
from filingframe.functions.dates import (
    parse_us_date,
    quarter_end,
    quarter_from_index,
    quarter_index,
)
from filingframe.operators.facts import FACT_COLUMNS
from filingframe.operators.revenue import AMOUNT, revenue_series

# The analysis range of the index revenue study.
ANALYSIS_START = dt.date(2011, 9, 30)
ANALYSIS_END = dt.date(2019, 6, 30)
ROSTER_COLUMNS = ("cik", "member_name", "start_date", "end_date")


def parse_roster(roster: DataFrame) -> DataFrame:
    """The roster with ``start_date`` and ``end_date`` parsed from month/day/year text."""
    return roster.withColumn("start_date", parse_us_date("start_text")) \
                 .withColumn("end_date", parse_us_date("end_text"))


def patch_rows(df: DataFrame, where: Column, column: str, value) -> DataFrame:
    """Overwrite one column in the rows matching ``where``; others stay as they are."""
    v = value if isinstance(value, Column) else F.lit(value)
    return df.withColumn(column, F.when(where, v.cast(df.schema[column].dataType))
                         .otherwise(F.col(column)))


def patch_roster(roster: DataFrame, cik: int, column: str, value) -> DataFrame:
    """Set ``column`` of one company's parsed roster rows to a caller-given value."""
    return patch_rows(parse_roster(roster).select(*ROSTER_COLUMNS),
                      F.col("cik") == F.lit(int(cik)), column, value)


def quarter_calendar(spark: SparkSession, start: dt.date = ANALYSIS_START,
                     end: dt.date = ANALYSIS_END) -> DataFrame:
    """One row per calendar quarter end from ``start`` to ``end`` inclusive."""
    lo = quarter_index(F.lit(start))
    hi = F.greatest(lo, quarter_index(F.lit(end)))
    return (spark.range(1)
            .select(F.explode(F.sequence(lo, hi)).alias("qi"))
            .select(quarter_from_index("qi").alias("quarter_end")))


def spell_quarters(roster: DataFrame, start: dt.date = ANALYSIS_START,
                   end: dt.date = ANALYSIS_END) -> DataFrame:
    """One row per roster spell and covered calendar quarter end in the range.

    A spell covers quarter end q when ``start_date <= q <= end_date``; a spell
    with a NULL or unparsed date covers nothing. Overlapping spells of one
    company give one row each.
    """
    parsed = parse_roster(roster) if "start_date" not in roster.columns else roster
    first = quarter_index(quarter_end("start_date"))
    last = (quarter_index("end_date")
            - F.when(quarter_end("end_date") == F.col("end_date"), 0).otherwise(1))
    lo = F.greatest(first, quarter_index(F.lit(start)))
    hi = F.least(last, quarter_index(F.lit(end)))
    covered = (parsed.filter(F.col("start_date").isNotNull() & F.col("end_date").isNotNull())
               .select("cik", lo.alias("lo"), hi.alias("hi"))
               .filter(F.col("lo") <= F.col("hi")))
    return (covered.select("cik", F.explode(F.sequence("lo", "hi")).alias("qi"))
            .select("cik", quarter_from_index("qi").alias("quarter_end")))


def members_on(roster: DataFrame, date: dt.date) -> DataFrame:
    """Roster rows whose spell covers ``date``, both ends inclusive."""
    parsed = parse_roster(roster) if "start_date" not in roster.columns else roster
    return parsed.filter(F.lit(date).between(F.col("start_date"), F.col("end_date")))


def members_at(roster: DataFrame, start: dt.date = ANALYSIS_START,
               end: dt.date = ANALYSIS_END) -> DataFrame:
    """Members at each quarter end of the range, with the number of covering spells."""
    return (spell_quarters(roster, start, end).groupBy("quarter_end", "cik")
            .agg(F.count(F.lit(1)).alias("n_spells")))


def join_roster(facts: DataFrame, roster: DataFrame, mode: str = "study") -> DataFrame:
    """Facts of roster companies, ignoring membership dates.

    Study mode is an inner join, so a company with two roster rows has
    every fact twice; clean mode is a semi-join.
    """
    if mode == "clean":
        return facts.join(roster.select("cik"), "cik", "left_semi")
    return facts.join(roster, "cik")


def join_members_at(series: DataFrame, roster: DataFrame, mode: str = "study",
                    start: dt.date = ANALYSIS_START, end: dt.date = ANALYSIS_END) -> DataFrame:
    """Series rows kept where the company was a member at that quarter end.

    Study mode pairs each row with every covering spell; clean mode keeps
    each row once however many spells cover it.
    """
    covered = spell_quarters(roster, start, end)
    if mode == "clean":
        return series.join(covered.distinct(), ["cik", "quarter_end"], "left_semi")
    return series.join(covered, ["cik", "quarter_end"])


def index_total(series: DataFrame, roster: DataFrame, spark: SparkSession,
                mode: str = "study", start: dt.date = ANALYSIS_START,
                end: dt.date = ANALYSIS_END) -> DataFrame:
    """Per quarter end, the strict sum of member values, with known sum and counts.

    Quarters are aggregated first and then left-joined from the calendar, so a
    quarter with no member rows totals 0 while a NULL value keeps its total NULL.
    """
    paired = join_members_at(series, roster, mode, start, end)
    totals = paired.groupBy("quarter_end").agg(
        strict_sum("value").cast(AMOUNT).alias("total"),
        known_sum("value").cast(AMOUNT).alias("total_known"),
        F.count(F.lit(1)).alias("n_facts"),
        null_count("value").alias("n_null"))
    zero = F.lit(0).cast(AMOUNT)
    return (quarter_calendar(spark, start, end).join(totals, "quarter_end", "left")
            .select("quarter_end",
                    F.when(F.col("n_facts").isNull(), zero).otherwise(F.col("total")).alias("total"),
                    F.coalesce("total_known", zero).alias("total_known"),
                    F.coalesce("n_facts", F.lit(0)).cast("bigint").alias("n_facts"),
                    F.coalesce("n_null", F.lit(0)).cast("bigint").alias("n_null")))


def member_revenue_series(quarterly: DataFrame, annual: DataFrame,
                          roster: DataFrame) -> DataFrame:
    """Revenue series of roster companies built from roster-joined facts.

    Each fact repeats once per roster row of its company before the series is
    built, which is how the index study counts: a company with two roster
    rows has its rows doubled, which also changes its three-row gap test.
    """
    q = join_roster(quarterly, roster, "study").select(*FACT_COLUMNS)
    a = join_roster(annual, roster, "study").select(*FACT_COLUMNS)
    return revenue_series(q, a, "study")
