"""Which lines of a statement add up to which total, and where such a total doesn't.

Statements don't say what their totals sum up. In some column of some filing a total equals
the lines directly above it; that makes a rule of the company, and every other place where the
same concepts stand in the same order is held against it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filingframe.operators.revenue import AMOUNT

COLUMN = ("adsh", "report", "ddate", "qtrs", "uom")


def statement_columns(pre: DataFrame, num: DataFrame, sub: DataFrame) -> DataFrame:
    """A row per statement column: its lines with an amount, in order, as the array ``lines``.

    A column is one date, length and unit of a statement. A line's amount is the greatest
    value the filer itself reports for its concept there, with the sign as shown. ``before``
    is the sum of the lines above, so any run of lines adds up to a difference of two.
    Parenthetical lines are left out and repeated ones count once. Both tables are dealt out by
    filing, which later steps can keep to.
    """
    lines = pre.filter("inpth = 0").select("adsh", "report", "line", "tag", "version", "negating").repartition("adsh").groupBy("adsh", "report", "line").agg(
        F.min(F.struct("tag", "version", "negating")).alias("x")).select("adsh", "report", "line", "x.*")
    values = num.filter("coreg is null and value is not null").select(
        "adsh", "tag", "version", "ddate", "qtrs", "uom", "value").repartition("adsh").groupBy(
        "adsh", "tag", "version", "ddate", "qtrs", "uom").agg(F.max("value").alias("value"))
    amount = F.when(F.col("negating") == 1, -F.col("value")).otherwise(F.col("value")).cast("decimal(28,4)")
    above = Window.partitionBy(*COLUMN).orderBy("line").rowsBetween(Window.unboundedPreceding, -1)
    return (lines.join(values, ["adsh", "tag", "version"]).withColumn("amount", amount)
            .withColumn("before", F.coalesce(F.sum("amount").over(above), F.lit(0)).cast(AMOUNT))
            .groupBy(*COLUMN).agg(F.array_sort(F.collect_list(F.struct("line", "tag", "amount", "before"))).alias("lines"))
            .filter(F.size("lines") > 2).join(sub.select("adsh", "cik"), "adsh"))


def _tags(first: Column, n: Column) -> Column:
    return F.transform(F.slice("lines", first, n), lambda x: x["tag"])


def subtotal_rules(columns: DataFrame) -> DataFrame:
    """Distinct rules per company: two or more ``parts`` that once added up to ``total_tag`` below them."""
    def starts(total: Column, at: Column) -> Column:
        fits = F.filter(F.sequence(F.lit(1), at - 1),
                        lambda first: F.element_at("lines", first)["before"] == total["before"] - total["amount"])
        return F.transform(fits, lambda first: F.struct(total["tag"].alias("total_tag"),
                                                        _tags(first, at + 1 - first).alias("parts")))

    found = F.flatten(F.transform("lines", lambda total, at: F.when(
        (at > 1) & (total["amount"] != 0), starts(total, at)).otherwise(F.array())))
    return columns.select("cik", F.inline(found)).distinct()


def statement_subtotals(columns: DataFrame) -> DataFrame:
    """Every place where the concepts of one of the company's rules stand in order.

    ``line`` is the total's and ``first_line`` the first part's; ``difference`` is the
    total less its parts, 0 where it adds up. Each column meets its company's rules once, and
    every line is held against the rules for its concept.
    """
    rules = subtotal_rules(columns).groupBy("cik", "total_tag").agg(F.collect_list("parts").alias("rules")).groupBy(
        "cik").agg(F.map_from_entries(F.collect_list(F.struct("total_tag", "rules"))).alias("rules"))

    def cuts(total: Column, at: Column) -> Column:
        fits = F.filter(F.coalesce(F.try_element_at("rules", total["tag"]), F.array()), lambda parts: F.when(
            F.size(parts) <= at, _tags(at + 1 - F.size(parts), F.size(parts)) == parts).otherwise(False))

        def place(parts: Column) -> Column:
            first = F.element_at("lines", at + 1 - F.size(parts))
            return F.struct(
                total["line"].alias("line"), first["line"].alias("first_line"), total["tag"].alias("total_tag"),
                parts.alias("parts"), total["amount"].alias("amount"),
                (total["amount"] - total["before"] + first["before"]).cast(AMOUNT).alias("difference"))

        return F.transform(fits, place)

    return columns.join(rules, "cik").select(*COLUMN, F.inline(F.flatten(F.transform("lines", cuts)))).select(
        *COLUMN, "line", "first_line", "total_tag", "parts", "amount", "difference")
