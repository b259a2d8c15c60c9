"""Passages that repeat across documents, by MinHash banding of paragraphs.

Every stretch of 30 words is a paragraph, and its smallest hash of 16 words in a row is its
band key. Neighbouring paragraphs mostly share their key, so about one word in eight carries
one. One band is enough: paragraphs of 49 words or more that share 80% of their five-word
shingles have 24 words in a row in common on average, and a common stretch of 30 words
always has a common key. Documents that collide are compared word by word from the keys
outwards, and stretches that differ by a few words are joined where the whole is similar.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filingframe.llm.components import connected_components, written
from filingframe.llm.words import hash_words, mix, slices

LEAST, SHINGLE = 20, 5
GRAM, REACH = 16, 15
_PLACED = ("doc_id long, first_word int, n_words int, first_key long, last_key long, "
           "before array<int>, after array<int>, others array<long>")


def _smallest(values: np.ndarray, size: int) -> np.ndarray:
    """Smallest value of every run of `size` values."""
    have = 1
    while have < size:
        step = min(have, size - have)
        values = np.minimum(values[:-step], values[step:])
        have += step
    return values


def grams(hashes: np.ndarray) -> np.ndarray:
    """Hash of the 16 words from every word on; the last 15 words have none."""
    step = 1
    while step < GRAM:
        hashes = mix(hashes[:-step]) + hashes[step:]
        step *= 2
    return mix(hashes)


def band_keys(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text position, first word and value of every band key.

    Texts too short for a paragraph have all their keys, so that they meet each other.
    """
    words = hash_words(texts)
    first, size = words.first, np.diff(words.first)
    if len(words.hashes) < GRAM:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    keys = grams(words.hashes)
    at = np.arange(len(keys))
    left = np.repeat(first[1:], size)[:len(keys)] - at
    chosen = (np.repeat(size, size)[:len(keys)] < GRAM + REACH - 1) & (left >= GRAM)
    if len(keys) >= REACH:
        low = _smallest(keys, REACH)
        low[left[:len(low)] < GRAM + REACH - 1] = 0
        edge = np.zeros(REACH - 1, np.uint64)
        chosen |= (~_smallest(~np.concatenate([edge, low, edge]), REACH) == keys) & (left >= GRAM)
    at = np.flatnonzero(chosen)
    text = np.searchsorted(first, at, "right") - 1
    return text, at - first[text], keys[at].view(np.int64)


def _keyed(docs: DataFrame) -> DataFrame:
    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for a, b in slices(texts):
                text, at, keys = band_keys(texts[a:b])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(text + a)), pa.array(at.astype(np.int32)), pa.array(keys)],
                    ["doc_id", "first_word", "key"])

    return docs.mapInArrow(listed, "doc_id long, first_word int, key long")


def _beside(hashes: np.ndarray, at: np.ndarray, step: int) -> pa.ListArray:
    """For each place the hashes of the next 1, 2, ... words in one direction, up to the text's end.

    Two places have as many equal words beside them as they have hashes in common.
    """
    places = at[:, None] + step * np.arange(REACH - 1)
    inside = (places >= 0) & (places < len(hashes))
    out, so_far = np.zeros(places.shape, np.uint32), np.zeros(len(at), np.uint64)
    for i in range(REACH - 1):
        so_far = mix(so_far + hashes[np.clip(places[:, i], 0, len(hashes) - 1)] + np.uint64(1))
        out[:, i] = so_far >> np.uint64(32)
    ends = np.concatenate([[0], np.cumsum(inside.sum(axis=1))]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(out[inside].view(np.int32)))


def _stretches(doc: int, text: str | None, places: list[dict]) -> pa.RecordBatch | None:
    """Stretches of touching keys that an earlier document has, and keys that later ones have from here.

    The latter have no words of their own: they say what stands beside the first copy.
    """
    hashes = hash_words([text]).hashes
    if len(hashes) < GRAM:
        return None
    at, key, other = (np.array([p[name] for p in places], np.int64) for name in ("first_word", "key", "other_id"))
    known = grams(hashes).view(np.int64)
    real = np.flatnonzero(known[np.minimum(at, len(known) - 1)] == key)
    real = real[np.argsort(at[real], kind="stable")]
    at, key, other = at[real], key[real], other[real]
    own = np.flatnonzero(other == doc)
    own = own[np.unique(key[own], return_index=True)[1]]
    copied = np.flatnonzero(other < doc)
    starts = np.flatnonzero(np.diff(at[copied], prepend=-GRAM - 1) > GRAM)
    head, tail = copied[starts], copied[np.append(starts[1:], len(copied)) - 1] if len(copied) else copied
    head, tail = np.concatenate([own, head]), np.concatenate([own, tail])
    n_words = at[tail] + GRAM - at[head]
    n_words[:len(own)] = 0
    others = [[]] * len(own) + [np.unique(x).tolist() for x in np.split(other[copied], starts[1:]) if len(x)]
    return pa.RecordBatch.from_arrays(
        [pa.array(np.full(len(head), doc)), pa.array(at[head].astype(np.int32)), pa.array(n_words.astype(np.int32)),
         pa.array(key[head]), pa.array(key[tail]), _beside(hashes, at[head] - 1, -1),
         _beside(hashes, at[tail] + GRAM, 1), pa.array(others, pa.list_(pa.int64()))],
        ["doc_id", "first_word", "n_words", "first_key", "last_key", "before", "after", "others"])


def _placed(docs: DataFrame, shared: DataFrame) -> DataFrame:
    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                found = _stretches(*row)
                if found is not None:
                    yield found

    places = shared.groupBy("doc_id").agg(F.collect_list(F.struct("first_word", "key", "other_id")).alias("places"))
    return docs.join(places, "doc_id").select("doc_id", "text", "places").mapInArrow(placed, _PLACED)


def _alike(one: Column, other: Column, gap: Column, other_gap: Column, percent: int) -> Column:
    """Whether two equal stretches and the words between them are similar as a whole."""
    shared = one + other - 2 * (SHINGLE - 1)
    both = 2 * (one + other - SHINGLE + 1) + gap + other_gap
    return (gap >= 0) & (other_gap >= 0) & (100 * shared >= percent * (both - shared))


def least_words(percent: int) -> int:
    """Equal words in a row that make paragraphs of 20 words similar."""
    n = LEAST - SHINGLE + 1
    return SHINGLE - 1 - (-2 * n * percent // (100 + percent))


def _whole(placed: DataFrame) -> DataFrame:
    """The stretches with all equal words beside them, and where they stand in the first copy."""
    firsts = placed.filter("n_words = 0").dropDuplicates(["first_key"])
    copies = placed.filter("n_words > 0")
    for side, key in (("before", "first_key"), ("after", "last_key")):
        copies = copies.join(firsts.select(
            F.col("first_key").alias(key), F.col("doc_id").alias(f"{side}_id"),
            F.col("first_word").alias(f"{side}_word"), F.col(side).alias(f"{side}_first")), key, "left")
    more = {side: F.coalesce(F.size(F.array_intersect(side, f"{side}_first")), F.lit(0)) for side in ("before", "after")}
    return copies.select(
        "doc_id", "others", "before_id", "after_id", (F.col("first_word") - more["before"]).alias("start"),
        (F.col("first_word") + F.col("n_words") + more["after"]).alias("end"),
        (F.col("before_word") - more["before"]).alias("other_start"),
        (F.col("after_word") + GRAM + more["after"]).alias("other_end")).distinct()


def repeated_passages(docs: DataFrame, percent: int = 80) -> DataFrame:
    """(doc_id, first_word, n_words, first_doc_id, group_id) of every passage to remove.

    A passage is a stretch of words that documents with a smaller doc_id hold too, the
    smallest of which is `first_doc_id`; that copy stays. Every copied stretch of 30 words
    or more is found, shorter ones mostly, and none too short to make 20 words similar.
    Words that differ between two copied stretches belong to the passage if the whole shares
    `percent` of its five-word shingles with the first copy. `group_id` is the smallest doc_id of
    all documents tied together by such passages. Null texts, texts of fewer than 16
    words and rows with a null doc_id take no part; repeated rows count once; rows that
    share a doc_id but not the text are searched each for itself; columns other than
    doc_id and text are ignored.
    """
    own = docs.select(docs["doc_id"].cast("long"), docs["text"].cast("string")).filter("doc_id is not null")
    keyed = _keyed(own)
    least = keyed.groupBy("key").agg(F.min("doc_id").alias("other_id"), F.max("doc_id").alias("last")).filter(
        "other_id < last").drop("last")
    shared = written(keyed.join(least, "key"), "shared-keys")
    found = _whole(written(_placed(own, shared), "copied-stretches"))
    order = Window.partitionBy("doc_id").orderBy("start", "end")
    last = {c: F.lag(c).over(order) for c in ("start", "end", "after_id", "other_end")}
    joined = (F.col("start") <= last["end"]) | ((F.col("before_id") == last["after_id"]) & _alike(
        last["end"] - last["start"], F.col("end") - F.col("start"), F.col("start") - last["end"],
        F.col("other_start") - last["other_end"], percent))
    passages = written(found.withColumn("fresh", (~F.coalesce(joined, F.lit(False))).cast("int")).withColumn(
        "run", F.sum("fresh").over(order)).groupBy("doc_id", "run").agg(
        F.min("start").alias("first_word"), (F.max("end") - F.min("start")).alias("n_words"),
        F.array_distinct(F.flatten(F.collect_list("others"))).alias("others")).filter(
        F.col("n_words") >= least_words(percent)), "passages")
    groups = connected_components(passages.select("doc_id", F.explode("others").alias("other_id")), "doc_id", "other_id")
    return passages.join(groups, F.col("doc_id") == F.col("node")).select(
        "doc_id", "first_word", "n_words", F.array_min("others").alias("first_doc_id"),
        F.col("component").alias("group_id"))
