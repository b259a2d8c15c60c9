"""Filers' own concepts matched to standard ones by the words of their labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def label_words(label: Column | str) -> Column:
    """Sorted distinct words of a label: lower-cased runs of letters and digits of any script."""
    words = F.regexp_extract_all(label, F.lit(r"[\p{L}\p{Nd}]+"), 0)
    return F.array_sort(F.array_distinct(F.transform(words, F.lower)))


def closest_labels(labels: DataFrame, standard: DataFrame) -> DataFrame:
    """The most similar standard concept of every label: words, standard_tag, similarity.

    ``labels`` holds distinct ``words``, ``standard`` rows of ``standard_tag`` and ``words``.
    Similarity is the share of common words in all words of both; ties go to the smallest
    tag, and a label without a common word has no row.

    The standard labels are indexed by word. A label first looks up its rarest indexed word
    only. A label at least as similar as the best one found there shares a known number of words
    with it, and so one of the rarest ``n`` of them; only those are looked up. Very
    common words are thus used for the few labels that have nothing else.
    """
    index = standard.select(F.explode("words").alias("word"), "standard_tag", F.col("words").alias("other"))
    rarity = index.groupBy("word").agg(F.count("*").alias("uses"))
    known = (labels.select("words", F.explode("words").alias("word")).join(rarity, "word")
             .groupBy("words").agg(F.array_sort(F.collect_list(F.struct("uses", "word"))).alias("rarest")))

    def best(probes: DataFrame) -> DataFrame:
        common = F.size(F.array_intersect("words", "other"))
        similarity = common / (F.size("words") + F.size("other") - common)
        found = probes.join(index, "word").select("words", "rarest", similarity.alias("similarity"), "standard_tag")
        top = found.groupBy("words", "rarest").agg(
            F.max("similarity").alias("similarity"),
            F.min_by("standard_tag", F.struct((-F.col("similarity")).alias("order"), "standard_tag")).alias("standard_tag"))
        return top

    first = best(known.withColumn("word", F.col("rarest")[0]["word"]))
    # The share is a quotient of small whole numbers; the allowance keeps its rounding harmless.
    shared = F.ceil(F.col("similarity") * F.size("words") - 1e-6).cast("int")
    needed = F.slice("rarest", F.lit(1), F.greatest(F.size("rarest") - shared + 1, F.lit(1)))
    return best(first.select("words", "rarest", F.explode(F.transform(needed, lambda x: x["word"])).alias("word"))).select(
        "words", "standard_tag", "similarity")


def filer_concept_matches(tag: DataFrame) -> DataFrame:
    """Every filer's own concept with the standard concept of the most similar label.

    Headings don't take part. If a concept has several labels, its best pair counts. Without
    a shared word ``standard_tag`` is NULL and ``similarity`` 0. Equal labels are matched once.
    """
    rows = tag.filter("abstract = 0").select("tag", "version", "custom", label_words("tlabel").alias("words"))
    own = rows.filter("custom = 1").drop("custom").distinct()
    standard = rows.filter("custom = 0").select(F.col("tag").alias("standard_tag"), "words").distinct()
    matches = closest_labels(own.select("words").dropna().distinct(), standard)
    order = Window.partitionBy("tag", "version").orderBy(F.desc_nulls_last("similarity"), "standard_tag")
    return (own.join(matches, "words", "left").withColumn("place", F.row_number().over(order)).filter("place = 1")
            .select("tag", "version", "standard_tag", F.coalesce("similarity", F.lit(0.0)).alias("similarity")))
