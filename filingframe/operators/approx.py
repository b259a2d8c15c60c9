"""Sketch-based summaries for very large inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingframe.operators.filings import with_lag


def approx_distinct_tags_per_batch(num: DataFrame, sub: DataFrame,
                                   rsd: float = 0.01) -> DataFrame:
    """Per delivery batch: a HyperLogLog++ estimate of distinct concepts and the exact row count."""
    return (num.join(sub.select("adsh", "batch"), "adsh")
            .groupBy("batch")
            .agg(F.approx_count_distinct("tag", rsd).alias("approx_tags"),
                 F.count(F.lit(1)).alias("n_rows")))


def approx_lag_quantiles(sub: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per form: the exact count and approximate median and 90th percentile of filing lag."""
    q = F.percentile_approx("lag_days", [0.5, 0.9], accuracy)
    return (with_lag(sub).groupBy("form")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("form", "n", F.col("_q")[0].cast("int").alias("p50"),
                    F.col("_q")[1].cast("int").alias("p90")))


def top_tags(num: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most reported concepts with their counts.

    Counts are exact: a grouped count partially aggregates on every executor,
    and the top-k runs as a per-partition take-ordered followed by a merge of
    ``k`` rows per partition, so the result is within any error bound. Only
    the ``k`` winners are gathered to number them.
    """
    counts = num.groupBy("tag").agg(F.count(F.lit(1)).alias("approx_count"))
    top = counts.orderBy(F.col("approx_count").desc(), F.col("tag").asc()).limit(k)
    ordered = top.agg(F.sort_array(F.collect_list(F.struct(
        (-F.col("approx_count")).alias("neg"), "tag", "approx_count"))).alias("top"))
    return (ordered.select(F.posexplode("top").alias("pos", "t"))
            .select(F.col("t.tag").alias("tag"), F.col("t.approx_count").alias("approx_count"),
                    (F.col("pos") + 1).cast("int").alias("rank")))
