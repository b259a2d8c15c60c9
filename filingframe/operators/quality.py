"""Data-quality checks on the raw numbers: repeats, orphans and bad fields."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingframe.functions.dates import parse_compact_date

NUM_COLUMNS = ("adsh", "tag", "version", "coreg", "ddate", "qtrs", "uom", "value", "footnote")


def dedupe_rows(df: DataFrame, columns=None) -> DataFrame:
    """One row per distinct whole row with ``copies``, the rows equal to it.

    A grouping over every column: NULLs group together, and the partial
    aggregation collapses copies before the shuffle.
    """
    cols = list(columns) if columns is not None else df.columns
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))


def validate_facts(num: DataFrame, sub: DataFrame) -> DataFrame:
    """Every num row with ``reason``: NULL when accepted, else the first failed check.

    Checks in order: ``orphan`` (no filing), ``bad_ddate`` (not a real
    ``yyyyMMdd`` date), ``bad_qtrs`` (not 0 to 4), ``repeat`` (a copy after the
    first of an exactly repeated row). Copies of a row are equal, so they fail
    the earlier checks together; repeats are counted by grouping and emitted as
    the copies beyond the first.
    """
    filings = sub.select("adsh").distinct().withColumn("_known", F.lit(True))
    grouped = dedupe_rows(num, NUM_COLUMNS).join(filings, "adsh", "left")
    first = (F.when(F.col("_known").isNull(), "orphan")
             .when(parse_compact_date("ddate").isNull(), "bad_ddate")
             .when(~F.col("qtrs").between(0, 4) | F.col("qtrs").isNull(), "bad_qtrs"))
    copies = F.explode(F.sequence(F.lit(1), F.col("copies")))
    return (grouped.select(*NUM_COLUMNS, first.alias("_first"), copies.alias("_copy"))
            .select(*NUM_COLUMNS,
                    F.when(F.col("_first").isNotNull(), F.col("_first"))
                    .when(F.col("_copy") > 1, "repeat").alias("reason")))


def duplicate_fact_report(num: DataFrame, sub: DataFrame) -> DataFrame:
    """Per delivery batch: rows, distinct rows, repeats and rows occurring more than once."""
    batched = num.join(sub.select("adsh", "batch"), "adsh", "left")
    return (dedupe_rows(batched, ("batch", *NUM_COLUMNS)).groupBy("batch")
            .agg(F.sum("copies").cast("bigint").alias("n_rows"),
                 F.count(F.lit(1)).alias("n_distinct"),
                 (F.sum("copies") - F.count(F.lit(1))).cast("bigint").alias("n_repeats"),
                 F.count(F.when(F.col("copies") > 1, 1)).alias("n_repeated_keys")))
