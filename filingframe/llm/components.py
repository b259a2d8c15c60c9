"""Connected components of a table of links, by alternating star steps."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingframe.session import fresh_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """The rows from a copy in the shared work folder, so a lost executor costs no recomputation."""
    path = fresh_dir(df.sparkSession, "llm", name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def row_key(docs: DataFrame) -> Column:
    """A key of a document's id, language, source and text, never null.

    Equal rows have equal keys, and get equal verdicts. Rows that only share an id, or have
    none, are told apart.
    """
    return F.xxhash64(*(docs[c] for c in ("doc_id", "lang", "source", "text") if c in docs.columns))


def without(docs: DataFrame, find: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The documents without the rows that `find` returns, given them with their key as doc_id."""
    gone = find(docs.withColumn("doc_id", row_key(docs))).select(F.col("doc_id").alias("gone_key")).distinct()
    return docs.join(gone, row_key(docs) == gone["gone_key"], "left_anti").select(*(docs[c] for c in docs.columns))


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Point neighbours of each node at its smallest neighbour.

    The minimum is pre-aggregated and joined back, so a node with very many
    neighbours is never gathered in one place.
    """
    both = links.union(links.select("v", "u")) if large else links
    low = both.groupBy("u").agg(F.min("v").alias("low")).withColumn("low", F.least("u", "low"))
    joined = both.join(low, "u")
    if large:
        out = joined.filter("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))
    else:
        out = joined.select(F.col("v").alias("u"), F.col("low").alias("v")).union(
            low.select("u", F.col("low").alias("v")))
    return out.filter("u > v").distinct()


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for every node with a link; component is its smallest node.

    Large and small star steps alternate until the links no longer change; each
    pass at least halves the longest chain in practice. An empty table of links
    gives an empty table.
    """
    links = written(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                    .filter("u > v").distinct(), "links")
    state = None
    while True:
        now = links.agg(F.count("u"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if tuple(now) == state or not now[0]:
            break
        state = tuple(now)
        links = written(_star(_star(links, large=True), large=False), "links")
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        links.select("v", "v").distinct())
