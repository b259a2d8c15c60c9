"""What was known when: values of current facts over time, and index totals after each delivery.

Both keep only what a later filing changed. A fact's history has a row per value it had,
and index totals after a batch differ from those before it by the companies whose revenue
the batch touched, so nothing is totalled anew for every date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filingframe.functions.dates import (parse_compact_date, quarter_end, quarter_from_index, quarter_index,
                                       quarter_sequence)
from filingframe.operators.facts import ANNUAL_AND_QUARTERLY, join_filings
from filingframe.operators.membership import ANALYSIS_END, ANALYSIS_START, spell_quarters
from filingframe.operators.revenue import AMOUNT, REVENUE_TAGS, derive_quarters, tag_priority

HISTORY_KEY = ("cik", "tag", "ddate", "qtrs")


def dated_facts(num: DataFrame, sub: DataFrame) -> DataFrame:
    """One-quarter and full-year numbers of annual and quarterly reports, with their filings."""
    lengths = (F.col("qtrs") == 1) | ((F.col("qtrs") == 4) & (F.col("fp") == "FY"))
    return join_filings(num.filter(F.col("qtrs").isin(1, 4)), sub).filter(
        lengths & F.col("form").isin(*ANNUAL_AND_QUARTERLY) & F.col("period").isNotNull())


def fact_history(facts: DataFrame) -> DataFrame:
    """A row per stretch of time over which a fact kept its value.

    At any instant a fact has the greatest value at the greatest ``period`` among the filings
    accepted until then, NULL only if all values there are NULL. ``known_to`` is the start
    of the next stretch, NULL for the current value. A late filing for an earlier period
    changes nothing, and a value that returns after another starts a new stretch.

    Rows are first reduced to the best one per fact and instant, within the tasks that read
    them, so that repeated lines and a filer's many rows aren't shuffled.
    """
    moments = facts.groupBy(*HISTORY_KEY, "accepted").agg(F.max(F.struct("period", "value")).alias("best"))
    over_time = Window.partitionBy(*HISTORY_KEY).orderBy("accepted")
    known = moments.withColumn("value", F.max("best").over(over_time)["value"])
    earlier = F.lag(F.struct("value")).over(over_time)
    changes = known.withColumn("earlier", earlier).filter(
        F.col("earlier").isNull() | ~F.col("value").eqNullSafe(F.col("earlier.value")))
    return changes.select(*HISTORY_KEY, "value", F.col("accepted").alias("known_from"),
                          F.lead("accepted").over(over_time).alias("known_to"))


def revenue_by_batch(facts: DataFrame) -> DataFrame:
    """The best revenue row that each batch brought per company, quarter and length.

    Best is the earliest listed concept, then the greatest date, period and value. As the best
    row of several batches is the best of their best ones, this is all that later steps need.
    """
    day = parse_compact_date("ddate")
    rows = facts.filter(F.col("tag").isin(*REVENUE_TAGS) & day.isNotNull())
    order = F.struct((-tag_priority()).alias("place"), "ddate", "period", "value")
    return rows.groupBy("cik", "qtrs", quarter_index(quarter_end(day)).alias("qi"), "batch").agg(
        F.max(order).alias("best"))


def revenue_vintages(by_batch: DataFrame) -> DataFrame:
    """Each company's revenue series as known after every batch that brought it revenue rows.

    Returns cik, batch, next_batch (from which a later vintage replaces it, NULL for the last),
    quarter_end and value. A vintage is built from the company's best rows per quarter,
    so its cost follows the quarters and not the numbers filed.
    """
    batches = by_batch.select("cik", F.col("batch").alias("known_at")).distinct().withColumn(
        "next_batch", F.lead("known_at").over(Window.partitionBy("cik").orderBy("known_at")))
    known = (by_batch.join(batches, "cik").filter(F.col("batch") <= F.col("known_at"))
             .groupBy(F.struct("cik", "known_at", "next_batch").alias("cik"), "qtrs", "qi").agg(F.max("best").alias("best"))
             .select("cik", "qtrs", quarter_from_index("qi").alias("quarter_end"), (-F.col("best.place")).alias("priority"),
                     F.element_at(F.array(*map(F.lit, REVENUE_TAGS)), -F.col("best.place")).alias("tag"),
                     "best.period", "best.value"))
    # A company as known at one batch counts as a company of its own here.
    reported, annual = known.filter("qtrs = 1"), known.filter("qtrs = 4")
    derived = derive_quarters(reported, annual, "clean")
    series = reported.select("cik", "quarter_end", F.col("value").cast(AMOUNT).alias("value")).unionByName(
        derived.select("cik", "quarter_end", "value"))
    return series.select("cik.cik", F.col("cik.known_at").alias("batch"), "cik.next_batch", "quarter_end", "value")


def index_vintages(vintages: DataFrame, roster: DataFrame, batches: DataFrame,
                   start: dt.date = ANALYSIS_START, end: dt.date = ANALYSIS_END) -> DataFrame:
    """Index revenue totals per quarter end as known after each of the ``batches``.

    A company's value enters at the batch that brought it and leaves at the batch that
    replaces it; totals are running sums of these changes. ``revision`` is the change of
    the known total since the batch before, NULL for the first.
    """
    members = vintages.join(spell_quarters(roster, start, end).distinct(), ["cik", "quarter_end"], "left_semi")
    change = lambda batch, sign: F.struct(F.col(batch).alias("batch"), F.lit(sign).alias("sign"))
    moves = members.select("quarter_end", "value", F.inline(F.array(change("batch", 1), change("next_batch", -1)))).filter(
        "batch is not null").groupBy("batch", "quarter_end").agg(
        F.sum(F.col("value") * F.col("sign")).cast(AMOUNT).alias("total_known"), F.sum("sign").alias("n_facts"),
        F.sum(F.when(F.col("value").isNull(), F.col("sign")).otherwise(0)).alias("n_null"))
    grid = batches.select("batch").distinct().select(
        "batch", F.explode(quarter_sequence(F.lit(start), F.lit(end))).alias("quarter_end"))
    over_time = Window.partitionBy("quarter_end").orderBy("batch")

    def so_far(column: str, kind) -> Column:
        return F.coalesce(F.sum(column).over(over_time), F.lit(0)).cast(kind).alias(column)

    totals = grid.join(moves, ["batch", "quarter_end"], "left").select(
        "batch", "quarter_end", so_far("total_known", AMOUNT), so_far("n_facts", "bigint"), so_far("n_null", "bigint"))
    return totals.select(
        "batch", "quarter_end", F.when(F.col("n_null") == 0, F.col("total_known")).alias("total"), "total_known", "n_facts",
        "n_null", (F.col("total_known") - F.lag("total_known").over(over_time)).cast(AMOUNT).alias("revision"))
