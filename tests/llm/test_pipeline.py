"""The corpus pipeline end to end on saved tables."""

from __future__ import annotations

import os
import random

import corpus_pipeline
from filingframe.llm import decontaminate, mixing, quality
from tests.conftest import data_root


def test_stages_keep_columns_and_take_effect(spark):
    path = os.path.join(data_root(), "odd")
    docs = spark.read.parquet(f"{path}/documents.parquet")
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.written(stage(spark, docs, path), name.replace(" ", "-"))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[-1] > counts[0] / 2
    last = corpus_pipeline.STAGES[-1][1](spark, docs, path).collect()
    assert [r.position for r in last] == sorted(r.position for r in last)
    assert {r.doc_id for r in last} <= {r.doc_id for r in docs.collect()}


def test_rows_with_null_or_repeated_ids_are_judged_one_by_one(spark):
    """One bad document among good ones that have no id, and one that shares its id with a good one."""
    rng = random.Random(5)
    prose = lambda: " ".join("".join(rng.choices(("ta", "ri", "mo", "sun", "ok"), k=3)) for _ in range(80))
    item = " ".join(f"question{i}" for i in range(12))
    texts = [prose() for _ in range(40)]
    rows = [(None if i % 2 else 7, t, "en", f"s{i % 3}", 1) for i, t in enumerate(texts)]
    for bad in ("too short", f"{prose()} {item} {prose()}"):
        docs = spark.createDataFrame([*rows, (None, bad, "en", "s0", 1), (7, bad, "en", "s0", 1)],
                                     "doc_id long, text string, lang string, source string, gone_key int")
        items = spark.createDataFrame([(1, item)], "item_id long, text string")
        kept = quality.drop_low_quality(docs, band=50.0) if bad == "too short" else decontaminate.drop_contaminated(docs, items)
        assert kept.columns == docs.columns and sorted(r.text for r in kept.collect()) == sorted(texts)
    mixed = mixing.training_order(spark.createDataFrame(rows, docs.schema))
    taken = {r.text for r in mixed.collect()}
    assert len(taken) > 20 and {r.doc_id for r in mixed.collect()} == {None, 7}


def test_quality_stage_drops_shuffled_letters(spark):
    """Invented words of Greek syllables; one text has its letters in another order."""
    rng = random.Random(14)
    texts = [" ".join("".join(rng.choices(("μα", "ρικ", "δολ", "συν", "βε"), k=3)) for _ in range(100)) for _ in range(60)]
    letters = list(texts[0].replace(" ", ""))
    rng.shuffle(letters)
    shuffled = " ".join("".join(letters[i:i + 7]) for i in range(0, len(letters), 7))
    docs = spark.createDataFrame([(i, t, "el", "s") for i, t in enumerate([*texts, shuffled])],
                                 "doc_id long, text string, lang string, source string")
    assert {r.doc_id for r in dict(corpus_pipeline.STAGES)["quality rules"](spark, docs, "").collect()} == set(range(60))
