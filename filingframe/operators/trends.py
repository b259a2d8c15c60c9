"""Analyses over the clean revenue series: growth, trailing totals, tags and trends.

The clean series has one value per company and calendar quarter, so
comparisons across quarters are range windows over the quarter index within
each company: no self-joins, and one shuffle by company serves all of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filingframe.functions.aggregates import known_sum, strict_sum
from filingframe.functions.dates import (
    parse_compact_date,
    quarter_end,
    quarter_from_index,
    quarter_index,
)
from filingframe.operators.facts import first_per_key, latest_version
from filingframe.operators.revenue import AMOUNT, REVENUE_TAGS, tag_priority


def _by_company(lo: int, hi: int) -> Window:
    return Window.partitionBy("cik").orderBy("qi").rangeBetween(lo, hi)


def trailing_twelve_months(series: DataFrame) -> DataFrame:
    """Sum of each quarter and the three before it, where all four are present."""
    w = _by_company(-3, 0)
    s = series.withColumn("qi", quarter_index("quarter_end"))
    return (s.select("cik", "quarter_end",
                     F.count(F.lit(1)).over(w).alias("_n"),
                     F.count("value").over(w).alias("_known"),
                     F.sum("value").over(w).alias("_sum"),
                     F.sum(F.col("is_derived").cast("int")).over(w).alias("_derived"))
            .filter(F.col("_n") == 4)
            .select("cik", "quarter_end",
                    F.when(F.col("_known") == 4, F.col("_sum")).cast(AMOUNT).alias("ttm"),
                    F.col("_derived").cast("int").alias("n_derived")))


def yoy_growth(series: DataFrame) -> DataFrame:
    """Growth over the same quarter a year earlier, where that quarter is in the series."""
    w = _by_company(-4, -4)
    s = series.withColumn("qi", quarter_index("quarter_end"))
    prior = F.col("prior_value")
    return (s.select("cik", "quarter_end", "value",
                     F.count(F.lit(1)).over(w).alias("_has"),
                     F.max("value").over(w).alias("prior_value"))
            .filter(F.col("_has") > 0)
            .select("cik", "quarter_end", prior.cast(AMOUNT).alias("prior_value"),
                    F.col("value").cast(AMOUNT).alias("value"),
                    F.when(prior != 0, F.col("value").cast("double") / prior.cast("double") - 1)
                    .alias("growth")))


def tag_usage(chosen: DataFrame, tags: Sequence[str] = REVENUE_TAGS) -> DataFrame:
    """How often each listed tag is the one chosen for a company's quarter."""
    return (chosen.groupBy("tag")
            .agg(F.countDistinct("cik").alias("n_companies"),
                 F.count(F.lit(1)).alias("n_quarters"))
            .select("tag", tag_priority(tags).alias("priority"), "n_companies", "n_quarters"))


def tag_switches(chosen: DataFrame) -> DataFrame:
    """Consecutive reported quarters of a company whose chosen tags differ."""
    w = Window.partitionBy("cik").orderBy("quarter_end")
    return (chosen.select("cik", "quarter_end", "tag",
                          F.lag("quarter_end").over(w).alias("prev_quarter_end"),
                          F.lag("tag").over(w).alias("from_tag"))
            .filter(F.col("prev_quarter_end").isNotNull() & (F.col("from_tag") != F.col("tag")))
            .select("cik", "quarter_end", "prev_quarter_end", "from_tag",
                    F.col("tag").alias("to_tag")))


def company_industry(sub: DataFrame) -> DataFrame:
    """Each company's industry code from its latest filing (greatest filed, then adsh)."""
    return sub.groupBy("cik").agg(F.max_by("sic", F.struct("filed", "adsh")).alias("sic"))


def sector_totals(series: DataFrame, sub: DataFrame) -> DataFrame:
    """Quarterly revenue totals by industry code; a NULL code is its own group."""
    return (series.join(company_industry(sub), "cik", "left")
            .groupBy("sic", "quarter_end")
            .agg(strict_sum("value").cast(AMOUNT).alias("total"),
                 known_sum("value").cast(AMOUNT).alias("total_known"),
                 F.countDistinct("cik").alias("n_companies")))


def annual_reconciliation(annual_best: DataFrame, series: DataFrame) -> DataFrame:
    """Each annual total against the sum of the series' four quarters ending with it.

    Annual rows and series rows go into one table partitioned by company, and
    a range window over the quarter index sums the series rows in the four
    quarters ending at each annual row: one shuffle and no join.
    """
    a = annual_best.select("cik", "quarter_end", F.col("value").alias("annual_value"),
                           F.lit(None).cast(AMOUNT).alias("value"), F.lit(True).alias("_annual"))
    s = series.select("cik", "quarter_end", F.lit(None).cast("decimal(28,4)").alias("annual_value"),
                      F.col("value").cast(AMOUNT).alias("value"), F.lit(False).alias("_annual"))
    w = _by_company(-3, 0)
    is_series = ~F.col("_annual")
    both = a.unionByName(s).withColumn("qi", quarter_index("quarter_end"))
    n = F.count(F.when(is_series, 1)).over(w)
    known = F.count(F.when(is_series, F.col("value"))).over(w)
    total = F.sum(F.when(is_series, F.col("value"))).over(w)
    out = (both.select("cik", "quarter_end", "annual_value", "_annual",
                       n.alias("_n"), known.alias("_known"), total.alias("_sum"))
           .filter("_annual"))
    qsum = F.when((F.col("_n") == 4) & (F.col("_known") == 4), F.col("_sum")).cast(AMOUNT)
    return out.select("cik", "quarter_end", "annual_value",
                      F.col("_n").cast("int").alias("n_quarters"),
                      qsum.alias("quarters_sum"),
                      (F.col("annual_value") - qsum).cast(AMOUNT).alias("difference"))


def trend_forecast(series: DataFrame, min_points: int = 8) -> DataFrame:
    """Least-squares line through each company's quarterly revenue and next quarter's forecast.

    ``t`` counts quarters from the company's first non-NULL quarter. The fit
    needs only per-company sums, so it is one grouped aggregation.
    """
    s = (series.filter(F.col("value").isNotNull())
         .withColumn("qi", quarter_index("quarter_end"))
         .withColumn("y", F.col("value").cast("double")))
    first = F.min("qi").over(Window.partitionBy("cik"))
    pts = s.withColumn("t", (F.col("qi") - first).cast("double"))
    agg = pts.groupBy("cik").agg(
        F.count(F.lit(1)).alias("n_points"),
        F.avg("t").alias("mt"), F.avg("y").alias("my"),
        F.sum(F.col("t") * F.col("t")).alias("stt"),
        F.sum(F.col("t") * F.col("y")).alias("sty"),
        F.min("qi").alias("lo"), F.max("qi").alias("hi"))
    sxx = F.col("stt") - F.col("n_points") * F.col("mt") * F.col("mt")
    sxy = F.col("sty") - F.col("n_points") * F.col("mt") * F.col("my")
    fit = (agg.filter(F.col("n_points") >= min_points)
           .withColumn("slope", sxy / sxx)
           .withColumn("intercept", F.col("my") - F.col("slope") * F.col("mt")))
    t_next = (F.col("hi") + 1 - F.col("lo")).cast("double")
    return fit.select("cik", "n_points", F.col("slope").cast("double").alias("slope"),
                      F.col("intercept").cast("double").alias("intercept"),
                      quarter_from_index(F.col("hi") + 1).alias("next_quarter"),
                      (F.col("intercept") + F.col("slope") * t_next).cast("double").alias("forecast"))


BALANCE_TAGS = {"Assets": "assets", "Liabilities": "liabilities", "StockholdersEquity": "equity"}


def balance_sheet_snapshot(num: DataFrame, sub: DataFrame,
                           forms: Sequence[str] = ("10-K", "10-Q")) -> DataFrame:
    """Latest total assets, liabilities and equity per company and balance-sheet date."""
    facts = (num.filter((F.col("qtrs") == 0) & F.col("coreg").isNull()
                        & F.col("tag").isin(list(BALANCE_TAGS)))
             .join(sub.select("adsh", "cik", "form", "period"), "adsh")
             .filter(F.col("form").isin(list(forms))))
    best = first_per_key(latest_version(facts), ("cik", "tag", "ddate"),
                         [F.col("value").desc_nulls_last()])
    return (best.groupBy("cik", "ddate")
            .agg(*[F.max(F.when(F.col("tag") == t, F.col("value"))).alias(c)
                   for t, c in BALANCE_TAGS.items()]))


def order_series(df: DataFrame, keys: Sequence[str], order: Sequence) -> DataFrame:
    """Number each key's rows 1, 2, ... in the given order as ``position``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("position", F.row_number().over(w).cast("int"))


def metric_series(quarterly: DataFrame, roster: DataFrame, tag: str, start) -> DataFrame:
    """One concept by quarter end for roster companies from ``start``, numbered per company.

    No tag fallback and no gap filling. Rows are joined to the roster on
    company id, ignoring dates, so each repeats once per roster row.
    """
    day = parse_compact_date("ddate")
    rows = (quarterly.filter((F.col("tag") == tag) & day.isNotNull())
            .withColumn("quarter_end", quarter_end(day))
            .filter(F.col("quarter_end") >= F.lit(start))
            .join(roster.select("cik"), "cik")
            .select("cik", "quarter_end", "ddate", "period", "value"))
    return order_series(rows, ["cik"], [F.col("quarter_end").asc(), F.col("ddate").asc(),
                                        F.col("period").asc(), F.col("value").asc_nulls_last()])


def quarterly_net_income(quarterly: DataFrame, tag: str = "NetIncomeLoss") -> DataFrame:
    """One net income value per company and calendar quarter.

    Facts of the concept with a real date, placed in their quarter; per
    company and quarter the greatest ``ddate``, then the greatest value with
    NULLs last.
    """
    day = parse_compact_date("ddate")
    rows = (quarterly.filter((F.col("tag") == tag) & day.isNotNull())
            .withColumn("quarter_end", quarter_end(day)))
    return first_per_key(rows, ("cik", "quarter_end"),
                         [F.col("ddate").desc(), F.col("value").desc_nulls_last()])


def net_margin(series: DataFrame, net_income: DataFrame) -> DataFrame:
    """Net income over revenue per company and quarter, where both are present."""
    ni = net_income.select("cik", "quarter_end", F.col("value").alias("net_income"))
    margin = F.when(F.col("value") != 0,
                    F.col("net_income").cast("double") / F.col("value").cast("double"))
    return (series.join(ni, ["cik", "quarter_end"])
            .select("cik", "quarter_end", F.col("value").cast(AMOUNT).alias("revenue"),
                    "net_income", "is_derived", margin.alias("margin")))
