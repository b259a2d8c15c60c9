"""Revenue filed in the wrong unit, such as thousands taken for dollars.

A company's revenue per quarter rarely changes by more than a factor of two against what it
filed around that time. A value that does so by a power of ten, against both the time before
and the time after, was filed in another unit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filingframe.functions.dates import quarter_index
from filingframe.operators.revenue import (AMOUNT, annual_revenue_rows, derive_quarters, preferred_revenue_rows)

ROW = ("cik", "quarter_end", "qtrs", "tag", "period", "priority", "value")
NEIGHBOURS = 8


def revenue_amounts(quarterly: DataFrame, annual: DataFrame) -> DataFrame:
    """The quarterly and annual revenue rows that a company's series is built from, with their length."""
    reported, years = preferred_revenue_rows(quarterly, "clean"), annual_revenue_rows(annual, "clean")
    return reported.withColumn("priority", F.lit(0)).withColumn("qtrs", F.lit(1)).select(*ROW).unionByName(
        years.withColumn("qtrs", F.lit(4)).select(*ROW))


def _shifted(value: Column, power: Column) -> Column:
    """``value / 10**power`` of a positive value to four decimals, half up, without inexact steps."""
    units = (value * 10_000).cast("decimal(38,0)")
    factor = F.pow(F.lit(10.0), F.abs(power)).cast("decimal(18,0)")
    whole = units + F.floor(factor / 2)
    down = ((whole - whole % factor) / factor).cast("decimal(33,0)") * F.lit("0.0001").cast("decimal(5,4)")
    return F.when(power > 0, down.cast(AMOUNT)).otherwise((value * factor).cast(AMOUNT))


def with_powers(amounts: DataFrame) -> DataFrame:
    """The rows with ``power``, the power of ten a value is off by (0 if none), and ``corrected``.

    A row's rate is its value per quarter. It is compared with the medians of the company's
    rates over the one to eight quarters before and after, of an even number the greater
    middle one. Values up to 0 are neither judged nor compared with. The windows hold at most two
    rows a quarter, however many numbers a company files.
    """
    over = Window.partitionBy("cik").orderBy(quarter_index("quarter_end"))
    rate = F.when(F.col("value") > 0, F.col("value").cast("double") / F.col("qtrs"))

    def median(first: int, last: int) -> Column:
        rates = F.array_sort(F.collect_list(rate).over(over.rangeBetween(first, last)))
        return F.get(rates, F.floor(F.size(rates) / 2).cast("int"))

    sides = amounts.withColumn("rate", rate).withColumn("earlier", median(-NEIGHBOURS, -1)).withColumn(
        "later", median(1, NEIGHBOURS))
    power = F.round(F.log10(F.col("rate") / F.coalesce("earlier", "later"))).cast("int")
    # Multiplied out on the side that keeps whole numbers whole, so that the bounds count exactly.
    larger, smaller = F.pow(F.lit(10.0), F.greatest("power", F.lit(0))), F.pow(F.lit(10.0), F.greatest(-F.col("power"), F.lit(0)))

    def off_by_power(median: str) -> Column:
        expected, found = F.col(median) * larger, F.col("rate") * smaller
        return F.col(median).isNull() | ((found * 2 >= expected) & (found <= expected * 2))

    judged = sides.withColumn("power", power).withColumn(
        "power", F.when(off_by_power("earlier") & off_by_power("later"), F.coalesce("power", F.lit(0))).otherwise(0))
    return judged.select(*ROW, "power", F.when(F.col("power") == 0, F.col("value").cast(AMOUNT)).otherwise(
        _shifted(F.col("value"), F.col("power"))).alias("corrected"))


def scale_errors(judged: DataFrame) -> DataFrame:
    """Only the values that are off, as filed and corrected."""
    return judged.filter("power != 0").select("cik", "quarter_end", "qtrs", "value", "power", "corrected")


def corrected_series(judged: DataFrame) -> DataFrame:
    """The clean revenue series rebuilt from corrected values, derived quarters included."""
    rows = judged.withColumn("value", F.col("corrected").cast("decimal(28,4)")).drop("corrected", "power")
    reported, years = rows.filter("qtrs = 1"), rows.filter("qtrs = 4")
    columns = "cik", "quarter_end", "tag", "period", F.col("value").cast(AMOUNT).alias("value")
    return reported.select(*columns, F.lit(False).alias("is_derived")).unionByName(
        derive_quarters(reported, years, "clean").select(*columns, F.lit(True).alias("is_derived")))
