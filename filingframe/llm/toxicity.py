"""Toxicity scores of documents: boosted trees over a few dense features, calibrated.

The lexicon is learned: words and word beginnings that labelled toxic documents use
far more often than others. Trees then score lexicon densities, how near such words
stand to the second person, capitals, punctuation and obfuscation, and an isotonic
fit on labelled rows that the trees have not seen turns their output into a
probability.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingframe.llm.components import written

MAX_LABELLED = 20_000
LEXICON_SIZE = 5_000
PREFIXES = (4, 5, 6)
_WORD = re.compile(r"\w+")
_UPPER, _PUNCTUATION = re.compile(r"[A-Z]"), re.compile(r"[!?.,;:]")
_OBFUSCATED = re.compile(r"[A-Za-z][0-9@$*#!%]+[A-Za-z]")
# Second-person words of English, German, French and Spanish.
SECOND_PERSON = frozenset(
    "you your yours yourself du dich dir dein deine ihr euch tu te toi ton ta vous votre tus usted ustedes".split())


def terms(word: str) -> list[str]:
    """The word itself and its beginnings, which end in a mark of their own."""
    return [word, *(word[:n] + "-" for n in PREFIXES if len(word) > n)]


def learn_lexicon(rows: DataFrame) -> dict[str, float]:
    """Strength of each term that marks toxic rows (text, label) beyond chance.

    A term stays if its likelihood ratio exceeds what the best of so many terms reaches
    by chance; at most LEXICON_SIZE of the strongest are kept.
    """

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, labels = [], []
            for text, label in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                own = {t for w in set(_WORD.findall((text or "").lower())) for t in terms(w)}
                found += own
                labels += [label] * len(own)
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.string()), pa.array(labels, pa.int32())],
                                             ["term", "label"])

    totals = rows.agg(F.sum("label"), F.count("*")).first()
    toxic, clean = float(totals[0] or 0), float((totals[1] or 0) - (totals[0] or 0))
    if not toxic or not clean:
        return {}
    counts = written(rows.select("text", "label").mapInArrow(listed, "term string, label int").groupBy("term").agg(
        F.sum("label").cast("double").alias("t"), F.sum(1 - F.col("label")).cast("double").alias("c")), "terms")
    seen, share = F.col("t") + F.col("c"), toxic / (toxic + clean)
    part = lambda n, p: F.when(n > 0, n * F.log(n / (seen * p))).otherwise(0.0)
    ratio = part(F.col("t"), share) + part(F.col("c"), 1 - share)
    strength = F.log((F.col("t") + 0.5) / (toxic + 1)) - F.log((F.col("c") + 0.5) / (clean + 1))
    best = counts.filter((strength > 1) & (ratio > math.log(max(2, counts.count())) + 1)).select(
        "term", strength.alias("strength")).orderBy(F.desc("strength"), "term").limit(LEXICON_SIZE)
    return {r.term: r.strength for r in best.collect()}


class Measure:
    """Dense features of a text under a lexicon."""

    def __init__(self, lexicon: dict[str, float]):
        self.lexicon = lexicon
        self.known: dict[str, float] = {}

    def strength(self, word: str) -> float:
        found = self.known.get(word)
        if found is None:
            if len(self.known) > 500_000:
                self.known.clear()
            found = self.known[word] = max(self.lexicon.get(t, 0.0) for t in terms(word))
        return found

    def features(self, text: str | None) -> list[float]:
        text = text or ""
        words, chars = _WORD.findall(text.lower()), max(1, len(text))
        strengths = list(map(self.strength, words))
        hits = [i for i, s in enumerate(strengths) if s]
        n, strong = max(1, len(words)), [strengths[i] for i in hits]
        near = sum(not SECOND_PERSON.isdisjoint(words[max(0, i - 5):i + 6]) for i in hits)
        return [len(hits) / n, sum(strong) / n, math.log1p(sum(strong)), max(strong, default=0.0),
                near / n, len(_UPPER.findall(text)) / chars, len(_PUNCTUATION.findall(text)) / chars,
                len(_OBFUSCATED.findall(text)) / n, math.log1p(n)]


def features(rows: DataFrame, lexicon: dict[str, float], key: str) -> DataFrame:
    """(key, features) of rows (key, text)."""

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        measure = Measure(lexicon)
        for batch in batches:
            values = [measure.features(t) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values, pa.list_(pa.float64()))],
                                             [key, "features"])

    kind = rows.schema[key].dataType.simpleString()
    return rows.select(key, "text").mapInArrow(measured, f"{key} {kind}, features array<double>").withColumn(
        "features", array_to_vector("features"))


def toxicity(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> DataFrame:
    """(doc_id, score): probability that a document is toxic, for every row.

    `labels` has (doc_id, toxic); rows with a null label or id teach nothing. Only the
    texts of labelled rows are learned from, at most about `max_labelled` of them in a fixed
    random order, a quarter of which calibrate. Null and empty texts are scored like
    any other. Without labels of both kinds every score is the share of toxic labels,
    0 if there are none. Repeated rows and null ids come back as they are; columns
    other than doc_id and text are ignored.
    """
    own = docs.select(docs["doc_id"], docs["text"].cast("string"))
    known = labels.select(labels["doc_id"], labels["toxic"].cast("int").alias("label")).dropna().dropDuplicates(
        ["doc_id"])
    place = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit("labelled")), 1) / F.lit(2.0 ** 63)
    share = min(1.0, max_labelled / max(1, known.count()))
    rows = written(own.join(known.filter(place < share), "doc_id").select(
        "text", "label", (F.pmod(F.xxhash64("doc_id", F.lit("calibrate")), F.lit(4)) == 0).alias("held")),
        "labelled")
    lexicon = learn_lexicon(rows)
    kinds = {(r.held, r.label) for r in rows.select("held", "label").distinct().collect()}
    if len(kinds) < 4:
        base = rows.agg(F.avg("label")).first()[0] or 0.0
        return own.select("doc_id", F.lit(float(base)).alias("score"))
    train = written(features(rows.select(
        (F.col("label") + 2 * F.col("held").cast("int")).alias("kind"), "text"), lexicon, "kind").select(
        (F.col("kind") % 2).cast("double").alias("label"), (F.col("kind") >= 2).alias("held"), "features"),
        "features").coalesce(4)
    trees = GBTClassifier(maxIter=20, maxDepth=3, stepSize=0.3, seed=7).fit(train.filter("not held"))

    def margin(scored: DataFrame) -> DataFrame:
        return trees.transform(scored).withColumn("margin", vector_to_array("probability")[1]).drop(
            "features", "rawPrediction", "probability", "prediction")

    fit = IsotonicRegression(featuresCol="margin").fit(margin(train.filter("held")))
    return fit.transform(margin(features(own, lexicon, "doc_id"))).select(
        "doc_id", F.least(F.greatest("prediction", F.lit(0.0)), F.lit(1.0)).alias("score"))


def toxicity_with_holdout(docs: DataFrame, labels: DataFrame, folds: int = 5) -> DataFrame:
    """(doc_id, held_out, score, predicted): scores that never learned from the held-out fold."""
    fold = lambda c: F.coalesce(F.crc32(c.cast("string")) % folds == 0, F.lit(False))
    scored = toxicity(docs, labels.filter(~fold(labels["doc_id"])))
    return scored.select("doc_id", fold(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
