"""Rebuilt statements: presentation lines joined to the numbers they show.

``pre`` says which concept sits on which line of which statement; ``num``
holds the numbers. The join on (adsh, tag) is many-to-many by nature: a
concept can sit on several lines and have several dates and durations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_statement(pre: DataFrame, stmt: str, adsh: str | None = None) -> DataFrame:
    """Lines of one statement type, optionally of one filing."""
    cond = F.col("stmt") == stmt
    if adsh is not None:
        cond = cond & (F.col("adsh") == adsh)
    return pre.filter(cond)


def join_presentation(pre: DataFrame, num: DataFrame) -> DataFrame:
    """Statement lines paired with every number of the filing for the line's concept."""
    return pre.join(num.withColumnRenamed("version", "num_version"), ["adsh", "tag"])


def statement(pre: DataFrame, num: DataFrame, requests: DataFrame, stmt: str,
              qtrs: int | None = 1) -> DataFrame:
    """Lines of a statement with the numbers at each requested filing's date.

    ``requests`` holds (adsh, ddate) pairs: the filing and the date to show.
    Lines whose concept has no number at that date drop out.
    """
    nums = num.join(requests.select("adsh", "ddate"), ["adsh", "ddate"], "left_semi")
    if qtrs is not None:
        nums = nums.filter(F.col("qtrs") == qtrs)
    return join_presentation(filter_statement(pre, stmt), nums)


def income_statements(sub: DataFrame, pre: DataFrame, num: DataFrame) -> DataFrame:
    """Every filing's income statement with its current-quarter numbers."""
    requests = (sub.filter(F.col("period").isNotNull())
                .select("adsh", F.col("period").alias("ddate")))
    return (statement(pre, num, requests, "IS", qtrs=1)
            .select("adsh", "report", "line", "plabel", "tag", "value"))


def full_statements(pre: DataFrame, num: DataFrame) -> DataFrame:
    """All statements of all filings joined to all their numbers."""
    return join_presentation(pre, num).select(
        "adsh", "stmt", "report", "line", "inpth", "plabel", "tag", "ddate", "qtrs",
        "coreg", "value", "negating")


def first_filing(sub: DataFrame, cik: int, period: int | None = None) -> DataFrame:
    """A company's first filing (smallest adsh) for a period, as a one-row table.

    Without a period, the company's greatest reported period is used.
    """
    own = sub.filter((F.col("cik") == F.lit(int(cik))) & F.col("period").isNotNull())
    if period is None:
        target = own.agg(F.max("period").alias("period"))
    else:
        target = own.sparkSession.range(1).select(F.lit(int(period)).alias("period"))
    return own.join(target, "period", "left_semi").agg(F.min("adsh").alias("adsh"))


def statement_for(sub: DataFrame, pre: DataFrame, num: DataFrame, cik: int,
                  period: int | None = None, stmt: str = "IS",
                  qtrs: int | None = None) -> DataFrame:
    """The statement lines of a company's first filing for a period, with its numbers.

    All numbers are kept unless ``qtrs`` names one duration.
    """
    filing = first_filing(sub, cik, period)
    lines = filter_statement(pre, stmt).join(filing, "adsh", "left_semi")
    nums = num.join(filing, "adsh", "left_semi")
    if qtrs is not None:
        nums = nums.filter(F.col("qtrs") == qtrs)
    return join_presentation(lines, nums).select(
        "adsh", "line", "plabel", "tag", "ddate", "qtrs", "value")


def member_lines(roster: DataFrame, sub: DataFrame, pre: DataFrame,
                 text: str = "revenue") -> DataFrame:
    """Roster companies' statement lines whose concept name contains ``text`` in any case."""
    filings = roster.select("cik", "member_name").join(sub.select("cik", "adsh", "period"), "cik")
    lines = pre.filter(F.lower("tag").contains(text.lower()))
    return filings.join(lines, "adsh").select(
        "member_name", "cik", "period", "line", "plabel", "tag")


def statement_line_counts(pre: DataFrame, sub: DataFrame) -> DataFrame:
    """Per delivery batch and statement type: lines, filings and parenthetical lines.

    Lines are counted per filing and statement type first, before the join,
    so only one row per filing and type meets ``sub`` and the distinct filing
    count becomes a plain count.
    """
    per_filing = (pre.groupBy("adsh", "stmt")
                  .agg(F.count(F.lit(1)).alias("n"),
                       F.count(F.when(F.col("inpth") == 1, 1)).alias("n_paren")))
    return (per_filing.join(sub.select("adsh", "batch"), "adsh")
            .groupBy("batch", "stmt")
            .agg(F.sum("n").cast("bigint").alias("n_lines"),
                 F.count(F.lit(1)).alias("n_filings"),
                 F.sum("n_paren").cast("bigint").alias("n_parenthetical")))
