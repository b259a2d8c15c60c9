"""Counts and searches used to check loaded tables and explore the concepts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingframe.functions.aggregates import row_digest


def row_count(df: DataFrame) -> DataFrame:
    """One row with the table's row count."""
    return df.agg(F.count(F.lit(1)).alias("rows"))


def distinct_rows(columns: Sequence[str]):
    """Aggregate counting distinct whole rows over the columns, a NULL equal to a NULL.

    Digests of the rows are counted, which are never NULL, so a row holding a
    NULL still counts, and only 16 bytes a row are shuffled.
    """
    return F.countDistinct(row_digest(columns))


def distinct_row_count(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row with the number of distinct whole rows over the columns."""
    cols = list(columns) if columns is not None else df.columns
    return df.agg(distinct_rows(cols).alias("distinct_rows"))


def table_counts(name: str, df: DataFrame, ignore: Sequence[str] = ()) -> DataFrame:
    """Rows, distinct rows and distinct rows without the ``ignore`` columns of one table."""
    rest = [c for c in df.columns if c not in set(ignore)]
    every = distinct_rows(df.columns)
    return df.agg(
        F.lit(name).alias("table_name"),
        F.count(F.lit(1)).alias("rows"),
        every.alias("distinct_rows"),
        (distinct_rows(rest) if ignore else every).alias("distinct_rows_no_batch"))


def filter_contains(df: DataFrame, column: str, text: str) -> DataFrame:
    """Rows whose column contains ``text`` as a literal, case-sensitive substring."""
    return df.filter(F.col(column).contains(text))


def filings_per_period(sub: DataFrame) -> DataFrame:
    """Filings by reported period over all forms; a NULL period is its own group."""
    return sub.groupBy("period").agg(F.count(F.lit(1)).alias("filings"))


def facts_per_period(num: DataFrame, sub: DataFrame) -> DataFrame:
    """Reported numbers by the period of their filing.

    Numbers are first counted per filing, so only one row per filing reaches
    the join with ``sub``.
    """
    per_filing = num.groupBy("adsh").agg(F.count(F.lit(1)).alias("n"))
    return (per_filing.join(sub.select("adsh", "period"), "adsh")
            .groupBy("period").agg(F.sum("n").cast("bigint").alias("facts")))


def tag_stats(tag: DataFrame) -> DataFrame:
    """Rows, distinct definitions ignoring the batch, and rows of the standard taxonomy."""
    rest = [c for c in tag.columns if c != "batch"]
    return tag.agg(F.count(F.lit(1)).alias("rows"),
                   distinct_rows(rest).alias("distinct_rows"),
                   F.count(F.when(F.col("version").contains("gaap"), 1)).alias("gaap_rows"))


def search_tags(tag: DataFrame, text: str = "Revenue",
                versions: Sequence[str] = ("gaap", "2018")) -> DataFrame:
    """Non-heading definitions whose name contains ``text`` and version all ``versions``."""
    cond = F.col("tag").contains(text) & (F.col("abstract") == 0)
    for v in versions:
        cond = cond & F.col("version").contains(v)
    return tag.filter(cond)


def custom_tag_share(num: DataFrame) -> DataFrame:
    """Per filing: its numbers, those using its own concepts, and their share."""
    return (num.groupBy("adsh")
            .agg(F.count(F.lit(1)).alias("n_facts"),
                 F.count(F.when(F.col("version") == F.col("adsh"), 1)).alias("n_custom"))
            .withColumn("share", (F.col("n_custom") / F.col("n_facts")).cast("double")))
