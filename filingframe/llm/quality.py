"""Quality rules for documents: repetition limits and language-model perplexity bands.

Spark counts the character n-grams of all documents and turns the counts into a modified
Kneser-Ney model, saved as a table that grows with the documents. Tasks read it in pieces
to give each document a perplexity. Documents far outside the middle of their language,
above or below, are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyarrow import dataset
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingframe.llm.components import without, written
from filingframe.llm.words import Words, hash_words, mix, slices
from filingframe.session import fresh_dir

ORDER = 5
MIN_WORDS, MAX_REPEATED_PERCENT = 10, 20
BAND = 2.0
_WHITE, _SYMBOLS = " \t\n\r\x0b\x0c", "#*$%&|<>"
_BLOCK_CHARS = 1 << 21
_STEP = np.uint64(0x9E3779B97F4A7C15)


def grams(texts: Sequence[str]) -> tuple[str, np.ndarray, np.ndarray]:
    """Character n-grams of texts with spaces on either side, one more than a text has characters.

    Gives the joined texts, where each n-gram starts in them, and its 64-bit hash.
    """
    joined = "".join(f"{' ' * (ORDER - 1)}{t} " for t in texts)
    codes = np.frombuffer(joined.encode("utf-32-le", "replace"), np.uint32)
    starts = np.ones(len(codes), bool)
    ends = np.cumsum([len(t) + ORDER for t in texts])
    starts[(ends[:, None] - np.arange(1, ORDER)).ravel()] = False
    at = np.flatnonzero(starts)
    key = np.zeros(len(codes) - ORDER + 1, np.uint64)
    for i in range(ORDER):
        key = key * _STEP + codes[i:len(key) + i]
    return joined, at, mix(key[at]).view(np.int64)


def count_grams(docs: DataFrame) -> DataFrame:
    """(gram, key, n): every n-gram of the texts, its hash and how often it occurs.

    An n-gram that a single document holds has n = 0: it says nothing about other text, and
    would make that document look well predicted.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column(0).to_pylist()]
            for a, b in slices(texts, _BLOCK_CHARS):
                joined, at, keys = grams(texts[a:b])
                doc = np.repeat(np.arange(b - a), [len(t) + 1 for t in texts[a:b]])
                turn = np.argsort(keys, kind="stable")
                keys, doc = keys[turn], doc[turn]
                new = np.append(True, keys[1:] != keys[:-1])
                first = np.flatnonzero(new)
                holders = np.add.reduceat(new | np.append(True, doc[1:] != doc[:-1]), first, dtype=np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([joined[i:i + ORDER] for i in at[turn[first]].tolist()], pa.string()),
                     pa.array(keys[first]), pa.array(np.diff(np.append(first, len(keys)))), pa.array(holders)],
                    ["gram", "key", "n", "holders"])

    return docs.select(docs["text"].cast("string")).mapInArrow(
        counted, "gram string, key long, n long, holders long").groupBy("gram", "key").agg(
        F.when(F.sum("holders") > 1, F.sum("n")).otherwise(0).alias("n"))


def discounts(n1: int, n2: int, n3: int, n4: int) -> list[float]:
    """What is taken off counts of 1, 2 and more, from the number of n-grams counted 1 to 4 times."""
    y = n1 / max(1, n1 + 2 * n2)
    raw = 1 - 2 * y * n2 / max(n1, 1), 2 - 3 * y * n3 / max(n2, 1), 3 - 4 * y * n4 / max(n3, 1)
    return [min(max(x, 0.0), most) for x, most in zip(raw, (0.95, 1.9, 2.9), strict=True)]


def shares(counts: DataFrame, order: int = ORDER) -> DataFrame:
    """The n-grams with `share`, the probability of their last character after those before it.

    Modified Kneser-Ney: lower orders count the distinct n-grams that an ending continues.
    """
    times = [F.count_if(F.col("n") == i) for i in (1, 2, 3, 4)]
    cut = discounts(*counts.agg(*times).first())
    own = F.col("n") - F.when(F.col("n") == 0, 0.0).when(F.col("n") == 1, cut[0]).when(
        F.col("n") == 2, cut[1]).otherwise(cut[2])
    spared = cut[0] * times[0] + cut[1] * times[1] + cut[2] * F.count_if(F.col("n") > 2)
    if order == 1:
        below = counts.select(F.col("gram").alias("ending")).withColumn("lower", F.lit(1 / max(1, counts.count())))
        keys = {"context": F.lit(""), "ending": F.col("gram")}
    else:
        keys = {"context": F.substring("gram", 1, order - 1), "ending": F.substring("gram", 2, order - 1)}
        lower = written(counts.groupBy(keys["ending"].alias("gram")).agg(
            F.count_if(F.col("n") > 0).alias("n")), "endings")
        below = shares(lower, order - 1).select(F.col("gram").alias("ending"), F.col("share").alias("lower"))
    contexts = counts.groupBy(keys["context"].alias("context")).agg(
        F.sum("n").alias("total"), spared.alias("spared"))
    share = F.when(F.col("total") > 0, (own + F.col("spared") * F.col("lower")) / F.col("total")).otherwise(F.col("lower"))
    return counts.withColumns(keys).join(contexts, "context").join(below, "ending").select(
        *counts.columns, share.alias("share"))


def fit_model(docs: DataFrame) -> str:
    """Folder of the saved model of all documents: (key, surprise) of every n-gram they hold."""
    path = fresh_dir(docs.sparkSession, "llm", "language-model")
    shares(written(count_grams(docs), "grams")).select("key", (-F.log("share")).alias("surprise")).write.parquet(path)
    return path


def surprises(texts: Sequence[str], model: str) -> np.ndarray:
    """Sum of the surprise of each text's characters; the model is read in pieces."""
    wanted, row = np.unique(grams(texts)[2], return_inverse=True)
    known = np.zeros(len(wanted))
    for piece in dataset.dataset(model, format="parquet").to_batches(batch_size=1 << 17, use_threads=False):
        keys = piece.column(0).to_numpy()
        at = np.minimum(np.searchsorted(wanted, keys), len(wanted) - 1)
        found = wanted[at] == keys
        known[at[found]] = piece.column(1).to_numpy()[found]
    sizes = np.array([len(t) + 1 for t in texts])
    return np.add.reduceat(known[row], np.cumsum(sizes) - sizes)


def repeated_words(words: Words, window: int = 5) -> list[int]:
    """For each text, its words inside word windows that it holds twice or more."""
    out = []
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
        n = b - a - window + 1
        if n < 2:
            out.append(0)
            continue
        key = np.zeros(n, np.uint64)
        for i in range(window):
            key = mix(key) + words.hashes[a + i:a + i + n]
        _, row, times = np.unique(key, return_inverse=True, return_counts=True)
        edge = np.zeros(b - a + 1, np.int64)
        at = np.flatnonzero(times[row] > 1)
        edge[at] += 1
        np.subtract.at(edge, at + window, 1)
        out.append(int((np.cumsum(edge) > 0).sum()))
    return out


def measure(docs: DataFrame, model: str) -> DataFrame:
    """Counts of the repetition rules and the mean surprise of a word of each document."""
    names = ["doc_id", "lang", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "surprise"]

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column(2).to_pylist()]
            for a, b in slices(texts, _BLOCK_CHARS):
                part = texts[a:b]
                words = hash_words(part, fold=False)
                lines = [[x for x in t.split("\n") if x.strip(_WHITE)] for t in part]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(a, b - a), batch.column(1).slice(a, b - a),
                    pa.array(np.diff(words.first)),
                    pa.array([len(t) - sum(map(t.count, _WHITE)) for t in part], pa.int64()),
                    pa.array([sum(map(t.count, _SYMBOLS)) for t in part], pa.int64()),
                    pa.array([len(x) - len(set(x)) for x in lines], pa.int64()),
                    pa.array(repeated_words(words), pa.int64()),
                    pa.array(surprises(part, model) / np.maximum(1, np.diff(words.first)))], names)

    return docs.select(docs["doc_id"].cast("long"), docs["lang"].cast("string"), docs["text"].cast("string")
                       ).mapInArrow(measured, "doc_id long, lang string, n_words long, word_chars long, "
                                    "n_symbols long, n_dup_lines long, n_repeat_words long, surprise double")


def quality(docs: DataFrame, band: float = BAND) -> DataFrame:
    """Counts, perplexity and verdict for every document.

    `base_failed` marks texts of fewer than 10 words, and those with over 20% of their
    words in repeated five-word windows. `kept` is false for these and where the
    logarithm of the perplexity lies more than `band` widths outside the middle half of
    the other documents of the language. Perplexity is per word, the product over its
    characters. A width is the interquartile range plus what chance adds to a mean over so
    few words, taking words to differ by as much as they surprise. Null and empty texts have
    no words and fail. A null language is a language of its own; repeated rows and null ids
    come back as they are; columns other than doc_id, lang and text are ignored.
    """
    rows = written(measure(docs, fit_model(docs)), "measures")
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    rows = rows.withColumns({"base_failed": failed, "language": F.coalesce(
        F.concat(F.lit("="), "lang"), F.lit(""))})
    bands = written(rows.filter("not base_failed").groupBy("language").agg(
        F.percentile_approx("surprise", [0.25, 0.75], 10_000).alias("q")), "bands")
    low, high = F.col("q")[0], F.col("q")[1]
    width = band * (high - low + (low + high) / 2 / F.sqrt(F.greatest("n_words", F.lit(1))))
    inside = F.col("surprise").between(low - width, high + width)
    return rows.join(bands, "language", "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.coalesce(inside, F.lit(False))).alias("kept"),
        F.exp("surprise").alias("perplexity"), F.exp(low - width).alias("least_perplexity"),
        F.exp(high + width).alias("most_perplexity"))


def drop_low_quality(docs: DataFrame, **options) -> DataFrame:
    """The documents without those that the rules reject, all columns as they were.

    Each row is judged by its own text, also where ids are null or repeated.
    """
    return without(docs, lambda rows: quality(rows, **options).filter("not kept"))
