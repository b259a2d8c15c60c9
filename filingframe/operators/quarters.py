"""Single-quarter values of every concept, and the panel of all companies built on them.

Cash flows are reported from the start of the fiscal year and fourth quarters are seldom
reported at all. Both follow from the difference of two reported amounts that begin on the
same day and end a quarter apart.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filingframe.functions.dates import parse_compact_date, quarter_end, quarter_from_index, quarter_index
from filingframe.operators.facts import ANNUAL_AND_QUARTERLY, join_filings
from filingframe.operators.revenue import AMOUNT

SERIES = ("cik", "tag", "uom")
SPANS = (1, 2, 3, 4)
# Panel columns filled from single-quarter values: the concepts tried for each, best first.
FLOWS = {
    "net_income": ("NetIncomeLoss", "ProfitLoss"),
    "operating_cash_flow": ("NetCashProvidedByUsedInOperatingActivities",),
    "investing_cash_flow": ("NetCashProvidedByUsedInInvestingActivities",),
    "financing_cash_flow": ("NetCashProvidedByUsedInFinancingActivities",),
}
BALANCES = ("assets", "liabilities", "equity")


def money_amounts(num: DataFrame, sub: DataFrame) -> DataFrame:
    """The filers' own money amounts over one to four quarters, with their calendar quarter.

    Amounts in any currency count, also of the filers' own concepts. Full years count only
    from annual reports (fiscal period ``FY``), as a four-quarter amount elsewhere is a comparison.
    """
    day = parse_compact_date("ddate")
    amounts = num.filter(F.col("qtrs").isin(*SPANS) & F.col("coreg").isNull() & F.col("value").isNotNull()
                         & F.col("uom").rlike("^[A-Z]{3}\\z") & day.isNotNull())
    return (join_filings(amounts, sub)
            .filter(F.col("form").isin(*ANNUAL_AND_QUARTERLY) & F.col("period").isNotNull()
                    & ((F.col("qtrs") < 4) | (F.col("fp") == "FY")))
            .withColumn("qi", quarter_index(quarter_end(day))))


def single_quarter_values(amounts: DataFrame) -> DataFrame:
    """One value per company, concept, currency and quarter: reported, or a difference.

    The amount of a quarter and length is the one with the greatest date, then period, then
    value. Without a one-quarter amount, the value is the amount over ``n`` quarters less that
    over ``n - 1`` ending a quarter earlier, for the smallest ``n`` with both. ``span`` is
    that ``n``, 1 for reported values. Derived values never serve to derive others.

    Amounts are reduced in the tasks that read them, so a filer with very many rows is
    shuffled as a row per quarter, and the look back is over a concept's quarters only.
    """
    newest = lambda n: F.max(F.when(F.col("qtrs") == n, F.struct("ddate", "period", "value")))["value"]
    cells = amounts.groupBy(*SERIES, "qi").agg(*(newest(n).cast(AMOUNT).alias(f"over_{n}") for n in SPANS))
    before = F.lag(F.struct("qi", *(f"over_{n}" for n in SPANS[:-1]))).over(Window.partitionBy(*SERIES).orderBy("qi"))

    def difference(n: int) -> Column:
        return F.when(F.col("before.qi") == F.col("qi") - 1, F.col(f"over_{n}") - F.col(f"before.over_{n - 1}")).cast(AMOUNT)

    found = F.coalesce(*(F.when(value.isNotNull(), F.struct(value.alias("value"), F.lit(n).alias("span")))
                         for n, value in ((1, F.col("over_1")), *((n, difference(n)) for n in SPANS[1:]))))
    return (cells.withColumn("before", before).withColumn("found", found).filter("found is not null")
            .select(*SERIES, quarter_from_index("qi").alias("quarter_end"), "found.value", "found.span"))


def company_quarter_panel(revenue: DataFrame, singles: DataFrame, balances: DataFrame) -> DataFrame:
    """Revenue, income, cash flows and balance sheet side by side, a row per company and quarter.

    ``revenue`` holds a value per company and quarter, ``singles`` the single-quarter values
    and ``balances`` a row per company and ``ddate``. A company and quarter known to any of
    them has a row; columns without a source row are NULL. If several balance dates fall
    into a quarter, the last one counts for all its columns.
    """
    places = {tag: (column, place) for column, tags in FLOWS.items() for place, tag in enumerate(tags)}
    flows = singles.filter((F.col("uom") == "USD") & F.col("tag").isin(*places))

    def best(column: str) -> Column:
        values = (F.max(F.when(F.col("tag") == tag, F.col("value"))) for tag in FLOWS[column])
        return F.coalesce(*values).alias(column)

    day = parse_compact_date("ddate")
    closing = (balances.filter(day.isNotNull()).groupBy("cik", quarter_end(day).alias("quarter_end"))
               .agg(F.max(F.struct("ddate", *BALANCES)).alias("last")).select("cik", "quarter_end", "last.*").drop("ddate"))
    parts = (revenue.select("cik", "quarter_end", F.col("value").alias("revenue")),
             flows.groupBy("cik", "quarter_end").agg(*map(best, FLOWS)), closing)
    return reduce(lambda a, b: a.join(b, ["cik", "quarter_end"], "full"), parts)
