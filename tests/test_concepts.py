"""Filers' own concepts matched to standard ones, on made-up labels and against all pairs."""

from __future__ import annotations

import random

from filingframe.operators import concepts

TAG = "tag string, version string, custom int, abstract int, tlabel string"


def matches(spark, own, standard):
    rows = [(t, "f", 1, 0, label) for t, label in own] + [(t, "us-gaap/2018", 0, 0, label) for t, label in standard]
    found = concepts.filer_concept_matches(spark.createDataFrame(rows, TAG)).collect()
    assert len(found) == len({t for t, _ in own})
    return {r.tag: (r.standard_tag, r.similarity) for r in found}


def test_labels_match_by_their_words(spark):
    standard = [("Revenues", "Revenues, Total"), ("Cash", "Cash and cash equivalents"), ("Debt", "Long-term debt"),
                ("Debt", "Debt"), ("Alike", "total REVENUES"), ("Null", None), ("Umlaut", "Erlöse 2018")]
    own = [("a", "TOTAL   revenues!"), ("b", "Equivalents of cash"), ("c", "debt"), ("d", "nothing shared"), ("e", None),
           ("f", "---"), ("g", "(erlöse)"), ("h", "unknown words"), ("h", "long term debt")]
    assert matches(spark, own * 2, standard) == {
        "a": ("Alike", 1.0), "b": ("Cash", 2 / 4), "c": ("Debt", 1.0), "d": (None, 0.0), "e": (None, 0.0), "f": (None, 0.0),
        "g": ("Umlaut", 0.5), "h": ("Debt", 1.0)}


def test_headings_take_no_part(spark):
    rows = [("x", "f", 1, 1, "a"), ("y", "f", 1, 0, "a"), ("S", "us-gaap/2018", 0, 1, "a")]
    found = concepts.filer_concept_matches(spark.createDataFrame(rows, TAG)).collect()
    assert [tuple(r) for r in found] == [("y", "f", None, 0.0)]


def test_best_match_equals_all_pairs(spark):
    """Few words, so that ties are frequent and common words are often all there is."""
    rng = random.Random(4)
    words = [f"w{i}" for i in range(12)]
    label = lambda: " ".join(rng.choices(words, [2 ** -i for i in range(12)], k=rng.randint(1, 7)))
    own, standard = ([(f"{kind}{i}", label()) for i in range(n)] for kind, n in (("own", 150), ("std", 80)))
    expected = {}
    for tag, text in own:
        mine, scores = set(text.split()), []
        for other, label_text in standard:
            theirs = set(label_text.split())
            scores.append((-len(mine & theirs) / len(mine | theirs), other))
        score, other = min(scores)
        expected[tag] = (other if score else None, -score)
    assert matches(spark, own, standard) == expected
