"""Quarterly revenue series: tag priority, missing quarters and derived quarters.

Companies report revenue under several synonymous concepts. Per company and
calendar quarter the earliest listed concept that is present wins. Quarters
missing between a company's first and last reported quarter are then derived
from the annual total minus the three preceding quarters, and a derived
quarter can in turn complete the three quarters before a later gap.

Two counting modes are offered. ``"study"``, the index study's own counting,
keeps every row of the winning concept and tests for exactly three rows in the three preceding
quarters, so repeated rows change the test and every listed annual concept at
a gap yields its own derived row. ``"clean"`` keeps one value per quarter and
derives one value per gap from the best annual concept.

Gaps are filled per company over arrays whose length is the number of quarters
in the company's span: rows are added up per quarter first, so the work stays
bounded however many numbers a filer reports.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from filingframe.functions.aggregates import known_sum, null_count, strict_sum
from filingframe.functions.dates import (
    parse_compact_date,
    quarter_end,
    quarter_from_index,
    quarter_index,
)
from filingframe.operators.facts import first_per_key

# The revenue concepts tried for every company, in priority order.
REVENUE_TAGS = (
    "Revenues",
    "SalesRevenueNet",
    "SalesRevenueServicesNet",
    "SalesRevenueGoodsNet",
    "RevenuesNetOfInterestExpense",
    "RevenueFromContractWithCustomerExcludingAssessedTax",
    "TotalRevenuesNetOfInterestExpense",
    "TotalRevenuesAndOtherIncome",
)

MODES = ("study", "clean")
AMOUNT = T.DecimalType(38, 4)
QUARTER_KEY = ("cik", "quarter_end")
ROW_COLUMNS = ("cik", "quarter_end", "ddate", "tag", "period", "value")
SERIES_COLUMNS = ("cik", "quarter_end", "tag", "period", "value", "is_derived")

DERIVED_TYPE = T.ArrayType(T.StructType([
    T.StructField("qi", T.IntegerType()),
    T.StructField("tag", T.StringType()),
    T.StructField("period", T.IntegerType()),
    T.StructField("value", AMOUNT),
]))
ANNUAL_TYPE = T.ArrayType(T.StructType([
    T.StructField("priority", T.IntegerType()),
    T.StructField("tag", T.StringType()),
    T.StructField("period", T.IntegerType()),
    T.StructField("value", T.DecimalType(28, 4)),
]))


def _check_mode(mode: str) -> None:
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}, not {mode!r}")


def tag_priority(tags: Sequence[str] = REVENUE_TAGS) -> Column:
    """1-based place of the row's tag in the list, 0 when it is not listed."""
    return F.array_position(F.array(*[F.lit(t) for t in tags]), F.col("tag")).cast("int")


def revenue_rows(facts: DataFrame, tags: Sequence[str] = REVENUE_TAGS) -> DataFrame:
    """Facts of the listed concepts with a real ``ddate``, placed in their quarter.

    ``quarter_end`` rounds the date up to its calendar quarter end and
    ``priority`` is the tag's place in the list. Both filters reference only
    the facts' key columns, so Spark pushes them below the latest-restatement
    window into the Parquet scan.
    """
    day = parse_compact_date("ddate")
    return (facts.filter(F.col("tag").isin(list(tags)) & day.isNotNull())
            .withColumn("quarter_end", quarter_end(day))
            .withColumn("priority", tag_priority(tags)))


def _clean_order() -> list[Column]:
    return [F.col("priority").asc(), F.col("ddate").desc(), F.col("period").desc(),
            F.col("value").desc_nulls_last()]


def prefer_tags(rows: DataFrame, mode: str = "study") -> DataFrame:
    """Per company and quarter, the rows of the earliest listed tag present.

    Presence decides, so a NULL value of a better tag still wins. Study
    mode keeps all rows of that tag; clean mode keeps one, breaking ties by
    the greatest ``ddate``, then ``period``, then value with NULLs last.
    """
    _check_mode(mode)
    if mode == "clean":
        return first_per_key(rows, QUARTER_KEY, _clean_order())
    best = F.rank().over(Window.partitionBy(*QUARTER_KEY).orderBy(F.col("priority").asc()))
    return rows.withColumn("_rank", best).filter(F.col("_rank") == 1).drop("_rank")


def preferred_revenue_rows(quarterly: DataFrame, mode: str = "study",
                           tags: Sequence[str] = REVENUE_TAGS) -> DataFrame:
    """Reported revenue rows per company and quarter, by tag priority."""
    return prefer_tags(revenue_rows(quarterly, tags), mode).select(*ROW_COLUMNS)


def annual_revenue_rows(annual: DataFrame, mode: str = "study",
                        tags: Sequence[str] = REVENUE_TAGS) -> DataFrame:
    """The annual totals a gap may be derived from.

    Study mode keeps, per company, quarter and listed tag, the first row
    by greatest ``ddate``, ``period`` and value; clean mode keeps only the
    best tag's first row.
    """
    _check_mode(mode)
    rows = revenue_rows(annual, tags)
    order = [F.col("ddate").desc(), F.col("period").desc(), F.col("value").desc_nulls_last()]
    if mode == "clean":
        return first_per_key(rows, QUARTER_KEY, _clean_order())
    return first_per_key(rows, (*QUARTER_KEY, "tag"), order)


def quarter_cells(reported: DataFrame) -> DataFrame:
    """Rows per company and quarter, laid on the company's dense quarter span.

    One row per company and every calendar quarter from its first to its last
    reported quarter: ``n`` rows, ``n_null`` of them NULL, ``s`` their strict
    sum (0 for an empty quarter) and ``s_known`` the NULL-skipping sum. The
    quarter cells of a company are gathered once, bounded by its span, and
    laid out densely with a map lookup, so no join is needed.
    """
    zero = F.lit(0).cast(AMOUNT)
    cells = (reported.withColumn("qi", quarter_index("quarter_end"))
             .groupBy("cik", "qi")
             .agg(F.count(F.lit(1)).alias("n"),
                  null_count("value").alias("n_null"),
                  strict_sum("value").cast(AMOUNT).alias("s"),
                  known_sum("value").cast(AMOUNT).alias("s_known")))
    empty = F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0).cast("bigint").alias("n_null"),
                     zero.alias("s"), zero.alias("s_known"))
    per_company = cells.groupBy("cik").agg(
        F.min("qi").alias("lo"), F.max("qi").alias("hi"),
        F.map_from_entries(F.collect_list(F.struct(
            "qi", F.struct("n", "n_null", "s", "s_known")))).alias("cells"))
    dense = per_company.select("cik", F.explode(F.transform(
        F.sequence("lo", "hi"),
        lambda q: F.struct(q.alias("qi"),
                           F.coalesce(F.try_element_at("cells", q), empty).alias("c")))).alias("d"))
    return dense.select("cik", F.col("d.qi").alias("qi"),
                        quarter_from_index("d.qi").alias("quarter_end"),
                        F.col("d.c.n").alias("n"), F.col("d.c.n_null").alias("n_null"),
                        F.col("d.c.s").alias("s"), F.col("d.c.s_known").alias("s_known"))


def missing_quarters(reported: DataFrame) -> DataFrame:
    """Quarters with no reported row strictly inside each company's span."""
    return (quarter_cells(reported).filter(F.col("n") == 0)
            .select("cik", "quarter_end"))


def series_span(reported: DataFrame) -> DataFrame:
    """First and last quarter per company, with quarters present and missing."""
    qi = quarter_index("quarter_end")
    return (reported.groupBy("cik")
            .agg(F.min("quarter_end").alias("first_quarter"),
                 F.max("quarter_end").alias("last_quarter"),
                 F.countDistinct("quarter_end").alias("n_present"),
                 (F.max(qi) - F.min(qi) + 1).alias("_span"),
                 F.count(F.lit(1)).alias("n_rows"))
            .select("cik", "first_quarter", "last_quarter", "n_present",
                    (F.col("_span") - F.col("n_present")).cast("bigint").alias("n_missing"),
                    "n_rows"))


def trailing_quarters(reported: DataFrame, n: int = 3) -> DataFrame:
    """Row count and strict sum over the ``n`` calendar quarters before each quarter."""
    w = Window.partitionBy("cik").orderBy("qi").rangeBetween(-n, -1)
    cells = quarter_cells(reported)
    prev_null = F.coalesce(F.sum("n_null").over(w), F.lit(0))
    return cells.select(
        "cik", "quarter_end",
        F.col("n").alias("n_here"),
        F.coalesce(F.sum("n").over(w), F.lit(0)).cast("bigint").alias("n_prev"),
        F.when(prev_null == 0, F.coalesce(F.sum("s_known").over(w), F.lit(0)))
        .cast(AMOUNT).alias("prev_sum"))


def _fold_company(cells: Column, mode: str) -> Column:
    """Walk a company's sorted quarter cells, deriving gaps as they come.

    The accumulator carries the last three cells (row count and strict sum)
    and the rows derived so far; a derived quarter becomes a cell for the
    gaps after it.
    """
    empty = F.array().cast(DERIVED_TYPE)
    zero = F.lit(0).cast(AMOUNT)
    start = F.struct(
        F.lit(0).cast("bigint").alias("n1"), zero.alias("s1"),
        F.lit(0).cast("bigint").alias("n2"), zero.alias("s2"),
        F.lit(0).cast("bigint").alias("n3"), zero.alias("s3"),
        empty.alias("out"))

    def step(acc: Column, c: Column) -> Column:
        if mode == "study":
            ready = (acc["n1"] + acc["n2"] + acc["n3"]) == 3
        else:
            ready = (acc["n1"] > 0) & (acc["n2"] > 0) & (acc["n3"] > 0)
        fill = (c["n"] == 0) & ready & (F.size(c["annual"]) > 0)
        before = acc["s1"] + acc["s2"] + acc["s3"]
        derived = F.when(fill, F.transform(c["annual"], lambda a: F.struct(
            c["qi"].alias("qi"), a["tag"].alias("tag"), a["period"].alias("period"),
            (a["value"] - before).cast(AMOUNT).alias("value")))).otherwise(empty)
        derived_sum = F.aggregate(derived, zero, lambda x, d: (x + d["value"]).cast(AMOUNT))
        reported = c["n"] > 0
        return F.struct(
            F.when(reported, c["n"]).otherwise(F.size(derived).cast("bigint")).alias("n1"),
            F.when(reported, c["s"]).otherwise(derived_sum).alias("s1"),
            acc["n1"].alias("n2"), acc["s1"].alias("s2"),
            acc["n2"].alias("n3"), acc["s2"].alias("s3"),
            F.concat(acc["out"], derived).alias("out"))

    return F.aggregate(cells, start, step, lambda acc: acc["out"])


def company_quarters(reported: DataFrame, annual_rows: DataFrame) -> DataFrame:
    """One row per company with reported revenue: its span, quarter cells and annual rows.

    A cell is the row count and strict sum of one reported quarter. Rows are added up
    before they are gathered, so that a company's arrays grow with its quarters only,
    however many rows it reports.
    """
    cell_type = T.StructType([T.StructField("n", T.LongType()), T.StructField("s", AMOUNT)])
    cells = (reported.groupBy("cik", quarter_index("quarter_end").alias("qi"))
             .agg(F.count(F.lit(1)).alias("n"), strict_sum("value").cast(AMOUNT).alias("s"))
             .select("cik", "qi", F.struct("n", "s").alias("cell"),
                     F.lit(None).cast(ANNUAL_TYPE.elementType).alias("ann")))
    ann = annual_rows.select("cik", quarter_index("quarter_end").alias("qi"),
                             F.lit(None).cast(cell_type).alias("cell"),
                             F.struct("priority", "tag", "period", "value").alias("ann"))
    is_cell = F.col("cell").isNotNull()
    return (cells.unionByName(ann).groupBy("cik")
            .agg(F.min(F.when(is_cell, F.col("qi"))).alias("lo"),
                 F.max(F.when(is_cell, F.col("qi"))).alias("hi"),
                 F.map_from_entries(F.collect_list(F.when(is_cell, F.struct("qi", "cell"))))
                 .alias("cells"),
                 F.collect_list(F.when(~is_cell, F.struct("qi", "ann"))).alias("anns"))
            .filter(F.col("lo").isNotNull()))


def _dense_cells() -> Column:
    """The company's quarters from first to last reported, each with its row count,
    strict sum of values and annual candidates in priority order."""
    empty = F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0).cast(AMOUNT).alias("s"))

    def cell(q: Column) -> Column:
        here = F.coalesce(F.try_element_at("cells", q), empty)
        annual = F.array_sort(F.transform(F.filter("anns", lambda a: a["qi"] == q),
                                          lambda a: a["ann"]))
        return F.struct(q.alias("qi"), here["n"].alias("n"), here["s"].alias("s"),
                        annual.alias("annual"))

    return F.transform(F.sequence("lo", "hi"), cell)


def derive_quarters(reported: DataFrame, annual_rows: DataFrame,
                    mode: str = "study") -> DataFrame:
    """Derived rows for the gaps between a company's reported quarters.

    A missing quarter is filled when the three calendar quarters before it
    hold exactly three rows (study) or a row each (clean), counting rows
    derived earlier, and an annual total exists at it: the annual value minus
    the strict sum of those rows, NULL if any is NULL, negatives kept.
    """
    _check_mode(mode)
    derived = _fold_company(_dense_cells(), mode)
    return (company_quarters(reported, annual_rows).select("cik", F.explode(derived).alias("d"))
            .select("cik", quarter_from_index("d.qi").alias("quarter_end"),
                    F.col("d.tag").alias("tag"), F.col("d.period").alias("period"),
                    F.col("d.value").alias("value")))


def revenue_series(quarterly: DataFrame, annual: DataFrame, mode: str = "study",
                   tags: Sequence[str] = REVENUE_TAGS) -> DataFrame:
    """Reported and derived quarterly revenue of every company in the facts."""
    _check_mode(mode)
    reported = preferred_revenue_rows(quarterly, mode, tags)
    derived = derive_quarters(reported, annual_revenue_rows(annual, mode, tags), mode)
    kept = reported.withColumn("value", F.col("value").cast(AMOUNT))
    return (kept.withColumn("is_derived", F.lit(False)).select(*SERIES_COLUMNS)
            .unionByName(derived.withColumn("is_derived", F.lit(True)).select(*SERIES_COLUMNS)))
