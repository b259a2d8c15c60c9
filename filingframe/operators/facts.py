"""Current facts: the latest restatement of every reported number.

A number (company, concept, date) recurs in every filing that reports it:
first as a current figure, later as a prior-year comparative, and again in
amendments. "Latest" is the filing with the greatest reporting ``period``;
every row at that period is kept, ties and exactly repeated lines included.

The rule is one ranking window partitioned by (cik, tag, ddate). Spark plans
``rank() == 1`` as a ``WindowGroupLimit`` on both sides of the shuffle, so
superseded rows are dropped before they are exchanged, and the groups spread
over companies, concepts and dates, so no single filer lands in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ANNUAL_AND_QUARTERLY = ("10-K", "10-Q")
WITH_AMENDMENTS = ("10-K", "10-Q", "10-K/A", "10-Q/A")
FACT_KEY = ("cik", "tag", "ddate")
FACT_COLUMNS = ("cik", "name", "tag", "ddate", "value", "period", "footnote")


def join_filings(num: DataFrame, sub: DataFrame) -> DataFrame:
    """Every reported number with the columns of the filing that carried it.

    An inner equi-join on ``adsh``: numbers of unknown filings drop out and
    prior-period comparatives stay in. Spark broadcasts ``sub`` only when its
    measured size is under the broadcast threshold and sort-merges otherwise.
    """
    return num.join(sub, "adsh")


def filter_quarterly(facts: DataFrame, forms: Sequence[str] = ANNUAL_AND_QUARTERLY) -> DataFrame:
    """One-quarter numbers of the listed forms; the form must match exactly."""
    return facts.filter((F.col("qtrs") == 1) & F.col("form").isin(list(forms)))


def filter_annual(facts: DataFrame, forms: Sequence[str] = ANNUAL_AND_QUARTERLY) -> DataFrame:
    """Full-year numbers (four quarters, fiscal period ``FY``) of the listed forms."""
    return facts.filter((F.col("qtrs") == 4) & (F.col("fp") == "FY")
                        & F.col("form").isin(list(forms)))


def latest_version(df: DataFrame, keys: Sequence[str] = FACT_KEY,
                   version: str = "period", method: str = "window") -> DataFrame:
    """Every row at the greatest ``version`` of its key; ties all survive.

    Rows with a NULL key or version drop out first, as a max-and-join-back
    would drop them. ``method="window"`` (the default) reads the input once
    and ranks within one shuffle. ``method="join"`` takes the grouped maximum,
    pre-aggregated before its shuffle, and joins it back; it reads the input
    twice but adaptive execution can split a key that holds a large share of
    all rows across many tasks, which a window cannot.
    """
    present = F.lit(True)
    for c in (*keys, version):
        present = present & F.col(c).isNotNull()
    rows = df.filter(present)
    if method == "join":
        return join_latest(rows, keys, version)
    if method != "window":
        raise ValueError(f"method must be 'window' or 'join', not {method!r}")
    w = Window.partitionBy(*keys).orderBy(F.col(version).desc())
    return (rows.withColumn("_rank", F.rank().over(w))
            .filter(F.col("_rank") == 1)
            .drop("_rank"))


def join_latest(df: DataFrame, keys: Sequence[str] = FACT_KEY,
                version: str = "period") -> DataFrame:
    """The latest rule written as a grouped maximum joined back to its rows.

    Equal to :func:`latest_version`; kept as the plain formulation to check it
    against, since it costs a second pass over the rows.
    """
    latest = df.groupBy(*keys).agg(F.max(version).alias(version))
    return df.join(latest, [*keys, version]).select(*df.columns)


def filter_periods(facts: DataFrame, dates: Sequence[int], qtrs: int | None = None,
                   column: str = "ddate") -> DataFrame:
    """Facts at the given ``yyyyMMdd`` dates, optionally of one duration."""
    cond = F.col(column).isin([int(d) for d in dates])
    if qtrs is not None:
        cond = cond & (F.col("qtrs") == qtrs)
    return facts.filter(cond)


def latest_period(facts: DataFrame, keys: Sequence[str] = FACT_KEY,
                  version: str = "period") -> DataFrame:
    """The greatest non-NULL ``version`` of each key, with the key's row count."""
    return facts.groupBy(*keys).agg(F.max(version).alias("max_period"),
                                    F.count(F.lit(1)).alias("n_rows"))


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first in the given order."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_rn", F.row_number().over(w))
            .filter(F.col("_rn") == 1).drop("_rn"))


def quarterly_candidates(num: DataFrame, sub: DataFrame,
                         forms: Sequence[str] = ANNUAL_AND_QUARTERLY) -> DataFrame:
    """One-quarter numbers of the listed forms, joined to their filings."""
    return filter_quarterly(join_filings(num, sub), forms)


def annual_candidates(num: DataFrame, sub: DataFrame,
                      forms: Sequence[str] = ANNUAL_AND_QUARTERLY) -> DataFrame:
    """Full-year numbers of the listed forms, joined to their filings."""
    return filter_annual(join_filings(num, sub), forms)


def quarterly_facts(num: DataFrame, sub: DataFrame,
                    forms: Sequence[str] = ANNUAL_AND_QUARTERLY,
                    columns: Sequence[str] = FACT_COLUMNS, method: str = "window") -> DataFrame:
    """The current quarterly facts: latest one-quarter numbers of annual and quarterly reports."""
    return latest_version(quarterly_candidates(num, sub, forms), method=method).select(*columns)


def annual_facts(num: DataFrame, sub: DataFrame,
                 forms: Sequence[str] = ANNUAL_AND_QUARTERLY,
                 columns: Sequence[str] = FACT_COLUMNS, method: str = "window") -> DataFrame:
    """The current annual facts: latest full-year numbers of annual and quarterly reports."""
    return latest_version(annual_candidates(num, sub, forms), method=method).select(*columns)


def filter_entity_tags(facts: DataFrame, ciks: Sequence[int] | DataFrame | None = None,
                       tags: Sequence[str] | None = None) -> DataFrame:
    """Facts of the given companies and concepts.

    ``ciks`` may be a DataFrame with a ``cik`` column, which becomes a
    semi-join instead of a literal list.
    """
    out = facts
    if tags is not None:
        out = out.filter(F.col("tag").isin(list(tags)))
    if isinstance(ciks, DataFrame):
        out = out.join(ciks.select("cik"), "cik", "left_semi")
    elif ciks is not None:
        out = out.filter(F.col("cik").isin([int(c) for c in ciks]))
    return out


def find_entities(sub: DataFrame, text: str) -> DataFrame:
    """Distinct company ids having a filing name that contains ``text`` exactly."""
    return sub.filter(F.col("name").contains(text)).select("cik").distinct()


def entity_metric(num: DataFrame, sub: DataFrame, ciks: DataFrame, tags: Sequence[str]) -> DataFrame:
    """Companies' current quarterly facts of the given concepts, all tags kept with no preference.

    Only the companies' own filings and the given concepts are joined and ranked.
    """
    return quarterly_facts(filter_entity_tags(num, tags=tags), filter_entity_tags(sub, ciks))


def restatement_ties(latest: DataFrame) -> DataFrame:
    """Keys whose latest period still holds two or more rows."""
    return (latest.groupBy(*FACT_KEY)
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.countDistinct("value").alias("n_values"),
                 F.countDistinct("adsh").alias("n_filings"))
            .filter(F.col("n_rows") >= 2))


def period_values(candidates: DataFrame) -> DataFrame:
    """Per key: its distinct periods and the value sets at the first and last.

    Rows are hash-partitioned once by the key, which then also serves the
    second aggregation, so the plan has a single exchange of the facts.
    """
    per_period = (candidates.repartition(*FACT_KEY)
                  .groupBy(*FACT_KEY, "period")
                  .agg(F.array_sort(F.collect_set("value")).alias("vals")))
    return (per_period.groupBy(*FACT_KEY)
            .agg(F.count(F.lit(1)).alias("n_periods"),
                 F.min("period").alias("first_period"),
                 F.max("period").alias("last_period"),
                 F.min_by("vals", "period").alias("first_values"),
                 F.max_by("vals", "period").alias("last_values")))


def restatement_changes(candidates: DataFrame) -> DataFrame:
    """Keys reported at two or more periods, comparing first and last values."""
    return (period_values(candidates)
            .filter(F.col("n_periods") >= 2)
            .select(*FACT_KEY, "first_period", "last_period", "first_values", "last_values",
                    (F.col("first_values") != F.col("last_values")).alias("changed")))


def restatements_per_company(candidates: DataFrame) -> DataFrame:
    """Per company: keys, keys reported again, and those whose value changed."""
    pv = period_values(candidates)
    again = F.col("n_periods") >= 2
    return pv.groupBy("cik").agg(
        F.count(F.lit(1)).alias("n_keys"),
        F.count(F.when(again, 1)).alias("n_reported_again"),
        F.count(F.when(again & (F.col("first_values") != F.col("last_values")), 1))
        .alias("n_changed"))
