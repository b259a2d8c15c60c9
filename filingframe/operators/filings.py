"""Filing-level views: delays, late filers, names over time and amendments."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filingframe.functions.dates import (
    batch_label,
    month_end,
    parse_compact_date,
    quarter_end,
    quarter_from_index,
    quarter_index,
)


def with_lag(sub: DataFrame) -> DataFrame:
    """Filings whose period and filed dates are both real, with ``lag_days`` between them."""
    period_day = parse_compact_date("period")
    filed_day = parse_compact_date("filed")
    return (sub.withColumn("lag_days", F.datediff(filed_day, period_day).cast("int"))
            .filter(F.col("lag_days").isNotNull()))


def filing_lag_by_form(sub: DataFrame) -> DataFrame:
    """Per form: filings, least, greatest and mean lag, and the lower median lag."""
    return (with_lag(sub).groupBy("form")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.min("lag_days").alias("min_lag"),
                 F.max("lag_days").alias("max_lag"),
                 F.avg("lag_days").cast("double").alias("avg_lag"),
                 F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY lag_days)")
                 .cast("int").alias("median_lag")))


def late_filings(sub: DataFrame, max_days: int = 120) -> DataFrame:
    """Filings filed more than ``max_days`` after their period end."""
    return (with_lag(sub).filter(F.col("lag_days") > max_days)
            .select("adsh", "cik", "form", "period", "filed", "lag_days", "batch"))


def company_name_history(sub: DataFrame) -> DataFrame:
    """Every exact name of each company with its first and last filing date."""
    return (sub.groupBy("cik", "name")
            .agg(F.min("filed").alias("first_filed"), F.max("filed").alias("last_filed"),
                 F.count(F.lit(1)).alias("n_filings")))


def filings_per_batch_form(sub: DataFrame, num: DataFrame) -> DataFrame:
    """Per delivery batch and form: filings, companies and reported numbers.

    Numbers are counted per filing before the join, so the join carries one
    row per filing rather than one per number.
    """
    per_filing = num.groupBy("adsh").agg(F.count(F.lit(1)).alias("n"))
    return (sub.select("adsh", "cik", "batch", "form")
            .join(per_filing, "adsh", "left")
            .groupBy("batch", "form")
            .agg(F.count(F.lit(1)).alias("n_filings"),
                 F.countDistinct("cik").alias("n_companies"),
                 F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_facts")))


def amendment_lag(sub: DataFrame) -> DataFrame:
    """Each amendment with the original it amends and the days between them.

    Originals are first reduced, per company, period, form and filed date, to
    the greatest accession number, so a group holds at most one original per
    calendar day however many reports a filer sends. Amendments and these
    originals are then ordered together by filed date, originals before
    amendments on the same day, and each amendment takes the last original
    seen: an as-of lookup in one sorted pass, with no pairs of filings formed.
    """
    rows = sub.filter(F.col("period").isNotNull())
    is_amend = F.col("form").endswith("/A")
    group = ["cik", "period", "base_form"]
    amendments = (rows.filter(is_amend)
                  .select("adsh", "cik", "form", "period", "filed",
                          F.expr("substring(form, 1, length(form) - 2)").alias("base_form"),
                          F.lit(True).alias("is_amendment")))
    originals = (rows.filter(~is_amend)
                 .groupBy("cik", "period", F.col("form").alias("base_form"), "filed")
                 .agg(F.max("adsh").alias("adsh"))
                 .select("adsh", "cik", F.col("base_form").alias("form"), "period", "filed",
                         "base_form", F.lit(False).alias("is_amendment")))
    w = (Window.partitionBy(*group)
         .orderBy(F.col("filed").asc(), F.col("is_amendment").asc(), F.col("adsh").asc())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    original = F.when(~F.col("is_amendment"), F.struct("adsh", "filed"))
    found = (amendments.unionByName(originals)
             .withColumn("orig", F.last(original, ignorenulls=True).over(w)))
    lag = F.datediff(parse_compact_date("filed"), parse_compact_date(F.col("orig.filed")))
    return (found.filter("is_amendment")
            .select("adsh", "cik", "form", "period",
                    F.col("orig.adsh").alias("original_adsh"),
                    lag.cast("int").alias("lag_days")))


def batch_labels(sub: DataFrame) -> DataFrame:
    """Each filing's filed quarter as an archive label, checked against its batch."""
    label = batch_label(parse_compact_date("filed"))
    return sub.select("adsh", label.alias("filed_label"), "batch",
                      F.coalesce(label == F.col("batch"), F.lit(False)).alias("matches"))


def previous_quarter_ends(sub: DataFrame, offsets: tuple[int, ...] = (-3, -6, -9)) -> DataFrame:
    """Month ends ``offsets`` months before each filing's period date."""
    day = parse_compact_date("period")
    return (sub.filter(day.isNotNull())
            .select("adsh", day.alias("d"),
                    F.explode(F.array(*[F.lit(o) for o in offsets])).alias("offset"))
            .select("adsh", F.col("offset").cast("int").alias("offset"),
                    month_end("d", F.col("offset")).alias("month_end")))


def fact_dates(num: DataFrame) -> DataFrame:
    """Each distinct stored fact date as a calendar date and quarter end, NULL if not real.

    Rows are counted per stored date first, so the parsing runs once per
    distinct value.
    """
    counts = num.groupBy("ddate").agg(F.count(F.lit(1)).alias("n_rows"))
    day = parse_compact_date("ddate")
    return counts.select("ddate", day.alias("day"), quarter_end(day).alias("quarter_end"), "n_rows")


def period_calendar(sub: DataFrame) -> DataFrame:
    """The dense calendar of quarter ends spanned by the filings' real period dates."""
    qi = quarter_index(parse_compact_date("period"))
    span = sub.agg(F.min(qi).alias("lo"), F.max(qi).alias("hi")).filter(F.col("lo").isNotNull())
    return (span.select(F.posexplode(F.sequence("lo", "hi")).alias("pos", "qi"))
            .select(quarter_from_index("qi").alias("quarter_end"),
                    (F.col("pos") + 1).cast("int").alias("position"),
                    batch_label(quarter_from_index("qi")).alias("label")))
