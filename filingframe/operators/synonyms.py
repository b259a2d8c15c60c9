"""Learn which reported concepts serve as revenue where no listed revenue concept is used.

Some filers report none of the listed revenue concepts, yet their statements carry revenue
under another name, or the parts it is made of, such as gross profit and the cost of revenue.
Companies that report both show which: on their dates one concept, or two added up, equals
the reported revenue to the cent. What holds there for most dates is a rule, and rules
apply to the companies that report its concepts but no revenue.

Every money concept takes part, however few companies use it. Matching parts are found by
joining on the missing amount, so pairs that don't add up are never formed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingframe.operators.revenue import REVENUE_TAGS, preferred_revenue_rows
from filingframe.session import fresh_dir
from filingframe.sources.tables import save_and_reload

KEY = ("cik", "ddate")


def money_values(quarterly: DataFrame, num: DataFrame, unit: str = "USD",
                 tags: Sequence[str] = REVENUE_TAGS) -> DataFrame:
    """One value per company, date and money concept outside the listed revenue concepts.

    Zeros are left out, as they add up with anything.
    """
    money = num.filter(F.col("uom") == unit).select("tag").distinct()
    return (quarterly.filter((F.col("value") != 0) & ~F.col("tag").isin(*tags)).join(money, "tag", "left_semi")
            .groupBy(*KEY, "tag").agg(F.max("value").alias("value")))


def reported_revenue(quarterly: DataFrame, tags: Sequence[str] = REVENUE_TAGS) -> DataFrame:
    """Revenue other than 0 per company and date, by the listed concepts."""
    return preferred_revenue_rows(quarterly, "clean", tags).filter("value != 0").select(
        *KEY, F.col("value").alias("revenue"))


def _with_parts(values: DataFrame, rules: DataFrame) -> DataFrame:
    """Each company's dates at which all parts of a rule are reported, with their sum."""
    ends = rules.withColumn("tag", F.col("parts")[0]).withColumn("other", F.element_at("parts", -1))
    other = values.select(*KEY, F.col("tag").alias("other"), F.col("value").alias("rest"))
    total = F.when(F.size("parts") == 1, F.col("value")).otherwise(F.col("value") + F.col("rest"))
    return ends.join(values, "tag").join(other, [*KEY, "other"]).withColumn("estimate", total)


def revenue_rules(values: DataFrame, revenue: DataFrame, min_matches: int = 5, min_share: float = 0.5) -> DataFrame:
    """Concepts that make up revenue: parts (one or two), n_matches, n_train, share.

    ``n_train`` counts the dates with revenue at which all parts are reported and ``share`` is
    how many of them add up exactly. A rule needs at least ``min_matches`` such dates, from
    more than one company, and ``min_share`` of all.
    """
    spark = values.sparkSession
    known = save_and_reload(values.join(revenue, list(KEY)), fresh_dir(spark, "labelled_values"))
    single = known.filter("value = revenue").select("cik", F.array("tag").alias("parts"))
    rest = known.select(*KEY, F.col("tag").alias("other"), F.col("value").alias("rest"))
    pairs = (known.withColumn("rest", (F.col("revenue") - F.col("value")).cast("decimal(28,4)"))
             .join(rest, [*KEY, "rest"]).filter("tag < other").select("cik", F.array("tag", "other").alias("parts")))
    matches = single.union(pairs).groupBy("parts").agg(
        F.count("*").alias("n_matches"), F.min("cik").alias("low"), F.max("cik").alias("high")).filter(
        (F.col("n_matches") >= min_matches) & (F.col("low") < F.col("high"))).drop("low", "high")
    uses = _with_parts(known.drop("revenue"), matches).groupBy("parts", "n_matches").agg(F.count("*").alias("n_train"))
    return uses.withColumn("share", F.col("n_matches") / F.col("n_train")).filter(F.col("share") >= min_share)


def estimated_revenue(values: DataFrame, rules: DataFrame) -> DataFrame:
    """Revenue per company and date by the most reliable rule whose parts it reports."""
    best = F.max_by(F.struct("estimate", "parts"), F.struct("share", "n_matches", "parts"))
    return _with_parts(values, rules).groupBy(*KEY).agg(best.alias("x")).select(*KEY, "x.estimate", "x.parts")


def revenue_synonyms(quarterly: DataFrame, num: DataFrame, tags: Sequence[str] = REVENUE_TAGS) -> DataFrame:
    """Per company without listed revenue concepts: the concepts that make up its revenue.

    One row per company and parts, with the rule's share and training dates, and the number
    of the company's dates whose revenue they give. A company can change its parts over time.
    """
    values = money_values(quarterly, num, tags=tags)
    rules = save_and_reload(revenue_rules(values, reported_revenue(quarterly, tags)),
                            fresh_dir(quarterly.sparkSession, "revenue_rules"))
    listed = quarterly.filter(F.col("tag").isin(*tags)).select("cik").distinct()
    return (estimated_revenue(values.join(listed, "cik", "left_anti"), rules)
            .groupBy("cik", "parts").agg(F.count("*").alias("n_quarters"))
            .join(rules, "parts").select("cik", "parts", "share", "n_train", "n_quarters"))
