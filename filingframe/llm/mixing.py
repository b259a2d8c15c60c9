"""Mixing sources to target weights along a time-varying curriculum.

Each source has a weight schedule over training time 0 to 1. Its integral gives the
source's share of all words; the running demand of the source, inverted, gives the
time at which each of its documents is due; documents are then sorted by that time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filingframe.llm.components import row_key, written

WORD = r"[^\x20\x09-\x0D]+"


def source_key(source: Column) -> Column:
    """A key that joins null sources too and keeps them apart from empty names."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def cyclic_schedules(sources: DataFrame, weights: Sequence[float] = (1, 2, 3),
                     tilts: Sequence[float] = (0.5, 0.0, -0.5)) -> DataFrame:
    """(key, knots): weights given out in turn to the sources by code point, null last.

    A tilt lets a weight rise (positive) or fall over training time around its mean.
    """
    turn = F.row_number().over(Window.orderBy(F.col("key") == "", "key")) - 1
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), turn % len(weights) + 1)
    tilt = F.element_at(F.array(*map(F.lit, map(float, tilts))), turn % len(tilts) + 1)
    knot = lambda t, w: F.struct(F.lit(t).alias("t"), w.alias("weight"))
    return sources.select("key", F.array(
        knot(0.0, weight * (1 - tilt)), knot(1.0, weight * (1 + tilt))).alias("knots"))


def _segments(knots: Column) -> Column:
    """Pieces of a schedule with the demand before each: before, area, t, width, weight, slope."""
    pairs = F.transform(F.sequence(F.lit(1), F.size(knots) - 1), lambda i: F.struct(
        F.element_at(knots, i).alias("a"), F.element_at(knots, i + 1).alias("b")))
    parts = F.transform(pairs, lambda p: F.struct(
        ((p["b"]["t"] - p["a"]["t"]) * (p["a"]["weight"] + p["b"]["weight"]) / 2).alias("area"),
        p["a"]["t"].alias("t"), (p["b"]["t"] - p["a"]["t"]).alias("width"),
        p["a"]["weight"].alias("weight"),
        ((p["b"]["weight"] - p["a"]["weight"]) / (p["b"]["t"] - p["a"]["t"])).alias("slope")))
    return F.transform(parts, lambda p, i: F.struct(
        F.aggregate(F.slice(parts, F.lit(1), i), F.lit(0.0), lambda s, x: s + x["area"]).alias("before"),
        *(p[c].alias(c) for c in ("area", "t", "width", "weight", "slope"))))


def _due(segments: Column, demand: Column) -> Column:
    """Training time at which a source's running demand reaches the given value."""
    part = F.coalesce(F.element_at(F.filter(segments, lambda s: (s["before"] <= demand) & (s["area"] > 0)),
                                   -1), F.element_at(segments, -1))
    rest = F.greatest(demand - part["before"], F.lit(0.0))
    root = F.sqrt(F.greatest(part["weight"] * part["weight"] + 2 * part["slope"] * rest, F.lit(0.0)))
    step = F.coalesce(F.try_divide(2 * rest, part["weight"] + root), F.lit(0.0))
    return F.least(part["t"] + F.least(step, part["width"]), F.lit(1.0))


def source_targets(sources: DataFrame, schedules: DataFrame, max_repeats: int) -> DataFrame:
    """Target words of each source: its share of all words, at most `max_repeats` times its own.

    What a source cannot take is shared again by weight. The sources are filled in
    order of words for each unit of weight, so running sums give the final level.
    """
    weighed = sources.join(schedules, "key").withColumn("segments", _segments(F.col("knots"))).withColumn(
        "weight", F.aggregate("segments", F.lit(0.0), lambda s, x: s + x["area"]))
    most = (F.col("source_size") * max_repeats).cast("double")
    fill = F.coalesce(F.try_divide(most, F.col("weight")), F.lit(float("inf")))
    order = Window.orderBy("fill", "key")
    before, everything = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    total = F.sum("source_size").over(everything)
    level = F.try_divide(total - F.coalesce(F.sum("most").over(before), F.lit(0.0)),
                         F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    ranked = weighed.withColumns({"most": most, "fill": fill}).withColumn("level", level)
    level = F.min(F.when(F.col("fill") >= F.col("level"), F.struct("fill", "key", "level"))).over(everything)
    return ranked.withColumn("level", level["level"]).withColumn(
        "target", F.least("most", F.coalesce(F.col("level") * F.col("weight"), F.col("most")))
    ).select("key", "source_size", "n_docs", "weight", "segments", "target")


def mix_sources(docs: DataFrame, schedules: DataFrame | None = None, max_repeats: int = 3) -> DataFrame:
    """(doc_id, size, source_size, target, taken, positions), sorted by first position.

    `size` counts the words of the text (null: 0). `taken` is how many words of the
    document the mix uses: every source is read in a fixed random order, whole passes
    first, and the last pass stops at the source's target, within a document if need
    be. `positions` has the training time of each pass over the document; documents
    that the mix leaves out have none and come last. `schedules` has (key, knots) for
    every source (see `source_key`); by default weights 1, 2, 3 repeat. Rows with equal
    or null doc_id count one by one; columns other than doc_id, source and text are
    ignored.
    """
    sized = written(docs.select(
        docs["doc_id"], source_key(docs["source"]).alias("key"),
        F.regexp_count(F.coalesce(docs["text"], F.lit("")), F.lit(WORD)).cast("long").alias("size"),
        (F.shiftrightunsigned(F.xxhash64(docs["doc_id"], F.lit("mix")), 1) / F.lit(2.0 ** 63)).alias("order")
    ), "sizes")
    sources = sized.groupBy("key").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    targets = written(source_targets(sources, schedules or cyclic_schedules(sources), max_repeats), "targets")

    # Running words within a source: over blocks first, then within each block.
    blocks = F.ceil(F.sqrt("n_docs"))
    placed = sized.join(targets, "key").withColumn(
        "block", F.least(F.floor(F.col("order") * blocks), blocks - 1))
    sums = placed.groupBy("key", "block").agg(F.sum("size").alias("words"))
    up_to = lambda *keys: Window.partitionBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select("key", "block", F.coalesce(
        F.sum("words").over(up_to("key").orderBy("block")), F.lit(0)).alias("start"))
    before = F.col("start") + F.coalesce(
        F.sum("size").over(up_to("key", "block").orderBy("order", "doc_id", "size")), F.lit(0))
    wanted = F.round("target").cast("long")
    passes = F.coalesce(F.expr("try_divide(wanted, source_size)"), F.lit(0.0)).cast("long")
    part = F.greatest(F.lit(0), F.least(
        F.col("size"), F.col("wanted") - F.col("passes") * F.col("source_size") - F.col("before")))
    due = lambda i: _due(F.col("segments"), F.col("weight") * F.least(F.lit(1.0), F.coalesce(F.try_divide(
        i * F.col("source_size") + F.col("before"), F.col("wanted")), F.lit(0.0))))
    times = F.filter(F.sequence(F.lit(0).cast("long"), F.col("passes")),
                     lambda i: (F.col("size") > 0) & ((i < F.col("passes")) | (F.col("part") > 0)))
    mixed = placed.join(starts, ["key", "block"]).withColumn("before", before).withColumn(
        "wanted", wanted).withColumn("passes", passes).withColumn("part", part)
    return mixed.select(
        "doc_id", "size", "source_size", "target",
        (F.col("passes") * F.col("size") + F.col("part")).alias("taken"),
        F.transform(times, due).alias("positions")
    ).orderBy(F.try_element_at("positions", F.lit(1)).asc_nulls_last(), "doc_id")


def training_order(docs: DataFrame, **options) -> DataFrame:
    """The documents as they are trained on: a row for each pass, sorted by `position`.

    `words_taken` is how many leading words of the text this pass uses, all of them but
    in the last document of a source. All columns of the documents are kept, but for columns
    named like these two, which are replaced. Rows with a null or repeated id count one by one;
    rows equal in id, language, source and text share their positions.
    """
    mixed = mix_sources(docs.withColumn("doc_id", row_key(docs)), **options).filter("taken > 0").select(
        F.col("doc_id").alias("mixed_id"), F.posexplode("positions").alias("pass", "position"),
        "size", "taken").dropDuplicates(["mixed_id", "pass"])
    words = F.least(F.col("size"), F.col("taken") - F.col("pass") * F.col("size"))
    due = mixed.select("mixed_id", F.struct("position", words.alias("words_taken")).alias("mixed"))
    rows = docs.join(due, row_key(docs) == due["mixed_id"])
    own = [docs[c] for c in docs.columns if c not in ("position", "words_taken")]
    return rows.select(*own, due["mixed"]["position"].alias("position"),
                       due["mixed"]["words_taken"].alias("words_taken")).orderBy("position", "doc_id")
