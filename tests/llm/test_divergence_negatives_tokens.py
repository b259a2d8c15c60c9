"""Source divergence and hard negatives against brute force, token files against the tokenizer."""

from __future__ import annotations

import os
import random
import re
import tempfile
import zlib
from collections import Counter

import numpy as np
import pytest

from filingframe.llm import divergence, hard_negatives, token_files

TERM = re.compile("[^\\x00-\\x40\\x5B-\\x60\\x7B-\\x7F]+")
DOCS = "doc_id long, text string, lang string, source string, term string, n long, share long"


def audited(docs, least, top):
    """Expected rows of the audit, straight from its definition."""
    counts, holders, out = {}, {}, set()
    for text, lang, source in docs:
        terms = TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        counts.setdefault((lang or "", source or ""), Counter()).update(terms)
        holders.setdefault(lang or "", Counter()).update(set(terms))
    for lang in holders:
        kept = [t for t, n in holders[lang].items() if n >= least]
        own = {s: c for (x, s), c in counts.items() if x == lang}

        def share(c):
            whole = sum(c[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (c[t] + 5) // whole for t in kept}

        usual, shares = share(sum(own.values(), Counter())), {s: share(c) for s, c in own.items()}
        for s in own:
            ranked = {"pair": [(-sum(abs(shares[s][t] - shares[o][t]) for t in kept), o.encode()) for o in own if o != s],
                      "term": [(usual[t] - shares[s][t], t.encode()) for t in kept
                               if own[s][t] and shares[s][t] > usual[t]]}
            for part, rows in ranked.items():
                out |= {(lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(sorted(rows), 1)
                        if part == "pair" or rank <= top}
    return out


@pytest.mark.parametrize("postings", (divergence.BLOCK_POSTINGS, 20))
def test_divergence_equals_its_definition(spark, postings):
    rng = random.Random(2)
    words = [f"{a}{b}" for a in ("ta", "Ri", "mo", "L\u00e9", "\u6f22", "ok") for b in ("n", "s", "-x", "1y", "")]
    docs = [(" ".join(rng.choices(words, k=rng.randint(0, 40))), rng.choice(("en", "de", None)),
             rng.choice(("a", "b", "\u00e9", "z", None))) for _ in range(150)]
    docs += [(None, "en", "silent"), ("", "fr", "a"), ("once", "fr", "b"), ("12 34", "xx", "alone"), docs[0]]
    rows = spark.createDataFrame([(i, *d, "x", 1, 1) for i, d in enumerate(docs)], DOCS)
    found = divergence.source_divergence(rows, min_documents=12, top_terms=4, block_postings=postings).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == audited(docs, 12, 4)
    assert divergence.source_divergence(rows.limit(0)).count() == 0


def mined(rows, every):
    """Expected hard negatives, from all scores."""
    good = [(i, np.floor(256 * np.array(v, np.float64)).astype(np.int64), label) for i, v, label in rows
            if None not in (i, v, label) and all(x is not None and np.isfinite(x) for x in v)]
    out = []
    for me, (anchor, vector, label) in enumerate(good):
        if anchor % every == 0:
            scores = [int(vector @ v) for _, v, _ in good]
            order = sorted(range(len(good)), key=lambda j: (-scores[j], good[j][0]))
            for p in [j for j in order if j != me and good[j][2] == label][:5]:
                near = [j for j in order if good[j][2] != label
                        and 30 * scores[p] <= 100 * scores[j] <= 90 * scores[p]][:10]
                out += [(anchor, good[p][0], rank, good[j][0], scores[p], scores[j]) for rank, j in enumerate(near, 1)]
    return sorted(out)


@pytest.mark.parametrize("scale", (0.5, 3e5))
def test_hard_negatives_equal_all_scores(spark, scale):
    """The larger scale leaves no room to pack several candidates."""
    rng = random.Random(7)
    rows = [(i, [rng.gauss(0.5, 1) * scale for _ in range(8)], rng.choice((1, 2, 3))) for i in range(300)]
    rows += [(i + 300, rows[5][1], 1 + i % 2) for i in range(40)]
    rows += [rows[0], rows[0], (340, None, 1), (350, [1.0] * 8, None), (None, [1.0] * 8, 1), (360, [float("nan")] * 8, 1),
             (370, [float("inf")] * 8, 2), (380, [None] * 8, 2), (390, [0.0] * 8, 9)]
    table = spark.createDataFrame([(*r, 1, 2) for r in rows], "vec_id long, embedding array<double>, label int, anchor int, rank int")
    for size in (hard_negatives.ROWS_PER_BLOCK, 50):
        found = hard_negatives.hard_negatives(table, every=10, rows_per_block=size).collect()
        assert sorted(map(tuple, found)) == mined(rows, 10)
    assert hard_negatives.hard_negatives(table.limit(0)).count() == 0


def test_packed_products_are_exact():
    rng = np.random.default_rng(1)
    for high in (1, 3, 300, 40_000, 10**7):
        anchors, rows = rng.integers(-high, high + 1, (5, 7)), rng.integers(-high, high + 1, (11, 7))
        packed = hard_negatives.pack(rows, int(np.abs(anchors).sum(axis=1).max()))
        assert (packed.fields > 1) == (high < 40_000)
        assert (hard_negatives.scores(anchors, packed) == anchors @ rows.T).all()


def test_blocks_give_their_ids_back():
    rng = np.random.default_rng(3)
    for ids in ([7], [0, 2**32 - 1], [5] * 1024, rng.integers(0, 50_000, 1024), [*rng.integers(90, 99, 1000), 2**31]):
        ids = np.array(ids, np.uint32)
        block = token_files.pack_block(ids)
        assert (token_files.unpack_block(memoryview(block), len(ids)) == ids).all()
    assert len(block) < 600


def test_records_are_read_in_part():
    texts = [np.arange(n, dtype="<u4") * 3 for n in (1, 5000, 0, 2)]
    (record,) = token_files.read_records(token_files.pack_record(2, 9, [4, None, 5, 6], [t.tobytes() for t in texts]) + b"\n")
    whole = np.concatenate(texts)
    assert (record.part, record.start, record.doc_ids, record.lengths.tolist()) == (2, 9, [4, None, 5, 6], [1, 5000, 0, 2])
    for a, b in ((0, len(whole)), (1000, 1030), (2047, 2049), (4096, 4096), (5001, 5003)):
        assert (record.ids(a, b) == whole[a:b]).all()


@pytest.mark.parametrize("record_ids", (token_files.RECORD_IDS, 50))
def test_token_files_hold_what_the_tokenizer_gives(spark, record_ids):
    from tokenizers import Tokenizer

    rng = random.Random(1)
    texts = [None, "", " \n", "It's  A\tTest\u00a0of 3 things!", "\u6f22\u5b57 e\u0301 \U0001f642", "<|endoftext|> x", "long " * 9000]
    texts += [" ".join(rng.choices(("alpha", "Beta's", "g4mma", "--"), k=rng.randint(1, 60))) for _ in range(60)]
    ids = [*range(len(texts) - 2, 0, -1), None, -5]
    rows = spark.createDataFrame([(i, t, "x", 1) for i, t in zip(ids, texts)], "doc_id long, text string, value string, part int")
    path, model = os.path.join(tempfile.mkdtemp(prefix="filingframe-test-"), "ids"), token_files.default_tokenizer_path()
    token_files.write_token_files(rows.repartition(3), path, model, 1, True, record_ids)
    expected, start, tokenizer = [], 0, Tokenizer.from_file(model)
    for i, text in sorted(zip(ids, texts), key=lambda x: (x[0] is not None, x[0] or 0)):
        own = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.append((i, start, len(own), zlib.crc32(np.array(own, "<u4")), own))
        start += len(own)
    found = token_files.read_token_files(spark, path, with_ids=True).orderBy("start").collect()
    assert [tuple(r) for r in found] == expected


def test_an_empty_table_gives_empty_token_files(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="filingframe-test-"), "ids")
    none = spark.createDataFrame([], "doc_id long, text string")
    token_files.write_token_files(none, path, token_files.default_tokenizer_path(), end_id=1)
    assert token_files.read_token_files(spark, path).count() == 0
