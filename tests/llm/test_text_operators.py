"""Operators on documents against brute force, on small made-up rows with odd cases among them."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from filingframe.llm import (decontaminate, line_dedup, mixing, near_dedup, paragraphs, quality,
                             token_counts, toxicity)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, node long"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(rng: random.Random, n: int) -> list[str]:
    """Made-up words; few enough syllables that some words repeat."""
    return ["".join(rng.choice(("ta", "ri", "mo", "lé", "sun", "ok")) for _ in range(rng.randint(1, 4)))
            for _ in range(n)]


def documents(spark, texts):
    """Rows with columns whose names the operators use inside."""
    return spark.createDataFrame([(i, t, "en", f"s{i % 3}" if i % 7 else None, len(t or ""), "x", 1)
                                  for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    rng, out = random.Random(3), [None, "", "  \n ", "one", "two words", "one"]
    for _ in range(25):
        words = prose(rng, rng.randint(20, 160))
        out.append(" ".join(words))
        for _ in range(rng.randint(0, 4)):
            copy = list(words)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = "edited"
            out.append(" ".join(copy))
    return [*out, " ".join(prose(rng, 20_000)), out[10]]


def shingles(text, k=3):
    w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i:i + k]) for i in range(len(w) - k + 1)} or ({tuple(w)} if w else set())


def near_groups(sets):
    """Smallest member of each set's group, from all pairs at least 85% similar."""
    root = list(range(len(sets)))
    for a, b in combinations(range(len(sets)), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= 85 * len(sets[a] | sets[b]):
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    return root


def test_near_duplicate_groups_equal_all_pairs(spark, texts):
    sets = [shingles(t) for t in texts]
    root = near_groups(sets)
    for node_size in (1024, 3):
        rows = near_dedup.near_duplicates(documents(spark, texts), 3, 85, node_size=node_size).collect()
        assert {r.doc_id: r.n_shingles for r in rows} == {i: len(s) for i, s in enumerate(sets)}
        assert {r.doc_id: r.component_id for r in rows} == dict(enumerate(root))
        assert all(r.kept == (r.doc_id == r.component_id) for r in rows)


def test_large_groups_of_near_copies_end_with_all_links(spark):
    """Long copies with a word of their own mostly have equal signatures, so no branching parts them."""
    rng = random.Random(6)
    words = [f"w{i}" for i in range(1000)]
    texts = []
    for i in range(40):
        copy = list(words)
        copy[rng.randrange(1000)] = f"own{i}"
        texts.append(" ".join(copy))
    for new in (70, 140, 210, 400):
        texts.append(" ".join([f"new{i}" for i in range(new)] + words[new:]))
    root = near_groups([shingles(t) for t in texts])
    rows = near_dedup.near_duplicates(documents(spark, texts), 3, 85, node_size=8).collect()
    assert {r.doc_id: r.component_id for r in rows} == dict(enumerate(root))
    assert root[42] == 0 and root[43] == 43


def test_documents_without_a_wanted_id_mostly_go_before_the_join(spark):
    docs = spark.range(50_000).selectExpr("nullif(id, 7) * 1024 as doc_id", "'text' as text")
    ids = spark.range(0, 50_000, 50).selectExpr("id * 1024 as doc_id", "1L as node")
    left = [r.doc_id for r in near_dedup.mostly_among(docs, ids.union(ids)).select("doc_id").collect()]
    assert {i * 1024 for i in range(0, 50_000, 50)} <= set(left)
    assert len(left) < 6_000
    assert near_dedup.mostly_among(docs, ids.limit(0)).count() == 0


def test_blocks_hold_every_pair_not_yet_in_one_group(spark):
    whole = spark.range(60).selectExpr("7L as node", "60L as n", "id as doc_id")
    groups = spark.range(45).selectExpr("id as node", "0L as component")
    nodes = {}
    for r in near_dedup.still_apart(whole, groups, 16).collect():
        nodes.setdefault(r.node, set()).add(r.doc_id)
    met = {pair for ids in nodes.values() for pair in combinations(sorted(ids), 2)}
    assert {(a, b) for a, b in combinations(range(60), 2) if b >= 45} <= met


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


@pytest.mark.parametrize("crowd", (line_dedup.CROWD, 0))
def test_repeated_lines_equal_all_pairs(spark, crowd):
    rng, lines = random.Random(5), ["short", "short", ""]
    for _ in range(120):
        line = list("".join(rng.choice("abcdé ") for _ in range(rng.randint(30, 80))).strip() + "end")
        lines.append("".join(line))
        for _ in range(rng.randint(0, 3)):
            at = rng.randrange(1, len(line) - 1)
            line[at:at + rng.randint(0, 1)] = rng.choice(("", "z"))
        lines.append("".join(line))
    found = line_dedup.repeated_lines(documents(spark, lines), crowd=crowd).collect()
    expected = {b for b in range(len(lines)) if lines[b] and any(
        lines[a] == lines[b] or min(len(lines[a]), len(lines[b])) >= 24 and distance(lines[a], lines[b]) <= 2
        for a in range(b))}
    assert {r.doc_id for r in found} == expected
    assert all(distance(lines[r.doc_id], lines[r.first_doc_id]) == r.edits for r in found)


def test_dropped_lines_leave_the_rest_of_the_document(spark):
    docs = documents(spark, ["first line of all\nsecond", "first line of all\nother", "second", None, ""])
    out = {r.doc_id: r for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert {i: r.text for i, r in out.items()} == {0: "first line of all\nsecond", 1: "other", 3: None, 4: ""}
    assert out[1].n_chars == 5 and list(out[1].asDict()) == docs.columns


def test_benchmark_items_are_found_within_a_fifth_of_their_words(spark):
    rng = random.Random(8)
    items = [" ".join(prose(rng, n)) for n in (12, 25, 25, 40, 60)]
    texts, held = [None, "", " ".join(prose(rng, 300))], set()
    for i, item in enumerate(items):
        for edits in (0, 1, len(item.split()) // 10):
            words = item.split()
            for _ in range(edits):
                words[rng.randrange(len(words))] = "changed"
            held.add((len(texts), i))
            texts.append(" ".join(prose(rng, 50) + words + prose(rng, 50)))
    bench = spark.createDataFrame([*enumerate(items), (9, None), (10, "the"), (None, "a")], "item_id long, text string")
    rows = decontaminate.benchmark_matches(documents(spark, texts), bench).collect()
    found = {(r.doc_id, r.item_id) for r in rows}
    assert found <= held and len(found) >= 0.9 * len(held)
    assert decontaminate.drop_contaminated(documents(spark, texts), bench.limit(0)).count() == len(texts)


def test_repeated_passages_are_found_inside_other_text(spark):
    rng = random.Random(4)
    new = lambda n: [f"w{rng.randrange(10**9)}" for _ in range(n)]
    texts, passage = [], [new(70) for _ in range(12)]
    for part in passage * 2:
        texts.append(" ".join(new(rng.randint(5, 90)) + part + new(rng.randint(5, 90))))
    texts += [" ".join(new(200)), None, ""]
    rows = paragraphs.repeated_passages(documents(spark, texts)).collect()
    assert {(r.doc_id, r.first_doc_id, r.group_id) for r in rows} == {(i + 12, i, i) for i in range(12)}


def test_equal_passages_are_found_beside_an_older_variant(spark):
    """The oldest document of each passage has another word in its middle, too unlike to count."""
    rng = random.Random(9)
    passages = [[f"w{rng.randrange(10**9)}" for _ in range(20)] for _ in range(60)]
    texts = [" ".join([*p[:10], "other", *p[11:]]) for p in passages] + [" ".join(p) for p in passages * 2]
    rows = paragraphs.repeated_passages(documents(spark, texts)).collect()
    assert {(r.doc_id, r.first_doc_id) for r in rows} == {(i + 120, i + 60) for i in range(60)}


def test_short_texts_that_differ_in_the_last_word(spark):
    """The first text is unlike the others."""
    words = [f"w{i}" for i in range(19)]
    texts = [" ".join(f"v{i}" for i in range(20)), *(" ".join([*words, f"end{i}"]) for i in range(12))]
    rows = paragraphs.repeated_passages(documents(spark, texts)).collect()
    assert {r.doc_id: r.first_doc_id for r in rows} == {i: 1 for i in range(2, 13)}


def test_copied_passages_are_found_to_the_word(spark):
    """Every copied stretch of 30 words or more, wherever it stands, and nothing beside it."""
    rng = random.Random(21)
    new = lambda n: [f"w{rng.randrange(10**9)}" for _ in range(n)]
    firsts, copies, expected = [], [], set()
    for i in range(150):
        part, before = new(rng.randint(30, 90)), rng.choice((0, 1, 40))
        firsts.append(" ".join(new(rng.choice((0, 3, 60))) + part + new(rng.choice((0, 50)))))
        copies.append(" ".join(new(before) + part + new(rng.choice((0, 2, 70)))))
        expected.add((i + 150, before, len(part), i, i))
    docs = documents(spark, firsts + copies)
    assert {tuple(r) for r in paragraphs.repeated_passages(docs.union(docs)).collect()} == expected


def test_a_passage_with_a_changed_word_is_one_passage(spark):
    """One word in 81 is changed; in the last pair half of the words between the copied stretches are."""
    rng = random.Random(22)
    new = lambda n: [f"w{rng.randrange(10**9)}" for _ in range(n)]
    first, last = new(40), new(40)
    texts = [first + new(1) + last, new(9) + first + new(1) + last, new(9) + first + new(40) + last]
    rows = paragraphs.repeated_passages(documents(spark, [" ".join(t) for t in texts])).collect()
    assert {tuple(r) for r in rows} == {(1, 9, 81, 0, 0), (2, 9, 40, 0, 0), (2, 89, 40, 0, 0)}


def test_passages_of_one_repeated_word_and_of_a_very_long_text(spark):
    rng = random.Random(23)
    long = " ".join(f"w{rng.randrange(10**9)}" for _ in range(200_000))
    rows = paragraphs.repeated_passages(documents(spark, ["a " * 500, "b", "a " * 300, long, "x " + long])).collect()
    assert {tuple(r) for r in rows} == {(2, 0, 300, 0, 0), (4, 1, 200_000, 3, 3)}


def test_token_counts_equal_the_tokenizer(spark, texts):
    from tokenizers import Tokenizer, models

    vocabulary = token_counts.read_vocabulary(token_counts.default_vocabulary_path())
    pieces = [("<unk>", -1e9), *((f"<0x{i:02X}>", -1e9) for i in range(256)), *vocabulary.pieces]
    tokenizer = Tokenizer(models.Unigram(pieces, 0, True))
    texts = [*texts, "a  b\n\nc\té ▁x 漢字 🙂🙂 "]
    rows = token_counts.count_tokens(documents(spark, texts), vocabulary).collect()
    assert {r.doc_id: r.n_tokens for r in rows} == {
        i: len(tokenizer.encode("▁" + t.replace(" ", "▁")).ids) if t else 0 for i, t in enumerate(texts)}


def test_mix_meets_targets(spark, texts):
    rows = mixing.mix_sources(documents(spark, texts)).collect()
    sizes = {i: len(WORD.findall(t or "")) for i, t in enumerate(texts)}
    assert {r.doc_id: r["size"] for r in rows} == sizes
    assert all(0 <= r.taken <= 3 * r["size"] for r in rows)
    source = {i: f"s{i % 3}" if i % 7 else None for i in sizes}
    names, total = ["s0", "s1", "s2", None], sum(sizes.values())
    most = {s: 3 * sum(n for i, n in sizes.items() if source[i] == s) for s in names}
    weight, target, free = dict(zip(names, (1, 2, 3, 1))), {}, set(names)
    while free:
        left, level = total - sum(target.values()), sum(weight[s] for s in free)
        full = {s for s in free if left * weight[s] / level >= most[s]}
        target |= {s: most[s] if full else left * weight[s] / level for s in full or free}
        free -= full or free
    for s in names:
        own = [r for r in rows if source[r.doc_id] == s]
        assert own[0].target == pytest.approx(target[s])
        assert sum(r.taken for r in own) == pytest.approx(target[s], abs=1)
    order = [r.positions[0] for r in rows if r.positions]
    assert order == sorted(order) and 0 <= order[0] <= order[-1] <= 1


def test_quality_counts_equal_plain_python(spark, texts):
    texts = [*texts, "a b c d e f " * 3, "same line here\nsame line here\n#$ <x>\n"]
    for r in quality.quality(documents(spark, texts)).collect():
        text = texts[r.doc_id] or ""
        words = WORD.findall(text)
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        inside = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(5)} if len(
            words) < 1000 else set()
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert (r.n_words, r.word_chars, r.n_dup_lines) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)))
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
        if len(words) < 1000:
            assert r.n_repeat_words == len(inside)
        assert r.kept <= (not r.base_failed)


def test_language_model_is_a_distribution(spark):
    """Shares equal modified Kneser-Ney in plain Python, where all characters after a context add up to 1."""
    docs = documents(spark, ["the cat sat on the mat", "a hat on the cat", "the hat", None])
    top = {r.gram: r.n for r in quality.count_grams(docs).collect()}
    assert top["t sat"] == 0 and top[" the "] == 4 and top["e cat"] == 2
    counts = {quality.ORDER: top}
    for order in range(quality.ORDER - 1, 0, -1):
        counts[order] = {g[1:]: 0 for g in counts[order + 1]}
        for gram, n in counts[order + 1].items():
            counts[order][gram[1:]] += n > 0
    letters = sorted(counts[1])

    def share(gram):
        if not gram:
            return 1 / len(letters)
        own = counts[len(gram)]
        cut = [0.0, *quality.discounts(*(list(own.values()).count(i) for i in (1, 2, 3, 4)))]
        after = [own.get(gram[:-1] + x, 0) for x in letters]
        if not sum(after):
            return share(gram[1:])
        spared = sum(cut[min(n, 3)] for n in after)
        n = own.get(gram, 0)
        return (n - cut[min(n, 3)] + spared * share(gram[1:])) / sum(after)

    for context in (" the", "e ca", "the ", "zzzz"):
        assert sum(share(context + x) for x in letters) == pytest.approx(1)
    assert {r.gram: r.share for r in quality.shares(quality.count_grams(docs)).collect()} == pytest.approx(
        {gram: share(gram) for gram in top})


def test_letters_in_another_order_are_rejected_in_any_script(spark):
    """Invented words of Cyrillic syllables; the last text has the same letters shuffled."""
    rng = random.Random(12)
    texts = [" ".join("".join(rng.choices(("ма", "рик", "дол", "сун", "ве"), k=3)) for _ in range(100))
             for _ in range(60)]
    letters = list(texts[0].replace(" ", ""))
    rng.shuffle(letters)
    texts.append(" ".join("".join(letters[i:i + 7]) for i in range(0, len(letters), 7)))
    rows = {r.doc_id: r.kept for r in quality.quality(documents(spark, texts)).collect()}
    assert rows == {i: i < 60 for i in range(61)}


def test_toxic_documents_are_told_from_others_by_held_out_labels(spark):
    """The insults are invented words, which only labels can teach."""
    rng, rows = random.Random(2), []
    for i in range(600):
        words, toxic = prose(rng, 60), int(i % 4 == 0)
        for _ in range(3 * toxic):
            words[rng.randrange(60)] = rng.choice(("grobnik", "grobnar", "vilbert"))
        rows.append((i, " ".join(words), toxic))
    docs = spark.createDataFrame([*rows, (600, None, None), (601, "", None)], "doc_id long, text string, toxic int")
    out = toxicity.toxicity_with_holdout(docs.drop("toxic"), docs.select("doc_id", "toxic")).join(docs, "doc_id")
    held = [r for r in out.collect() if r.held_out and r.toxic is not None]
    assert sum(r.predicted == r.toxic for r in held) >= 0.95 * len(held)
    nothing = toxicity.toxicity(docs, docs.select("doc_id", F.lit(None).cast("int").alias("toxic")))
    assert {r.score for r in nothing.collect()} == {0.0}


def test_empty_tables_give_empty_results(spark):
    none = documents(spark, ["x"]).limit(0)
    bench = spark.createDataFrame([(1, "a b c d e f")], "item_id long, text string")
    vocabulary = token_counts.Vocabulary((("▁", -1.0),))
    for out in (near_dedup.near_duplicates(none), line_dedup.repeated_lines(none), quality.quality(none),
                decontaminate.benchmark_matches(none, bench), paragraphs.repeated_passages(none),
                mixing.mix_sources(none), token_counts.count_tokens(none, vocabulary),
                toxicity.toxicity(none, none.select("doc_id", F.lit(1).alias("toxic")))):
        assert out.count() == 0


@pytest.mark.parametrize("node_size", [3, 1024])
def test_only_documents_with_like_signatures_are_compared(spark, node_size):
    """Documents 0 to 4 differ in a few tokens each, 5 to 9 in all; all ten share a node."""
    rng = random.Random(31)
    base = [rng.randrange(2**32) for _ in range(near_dedup.SIGNATURE)]
    marks = []
    for i in range(10):
        own = [rng.randrange(2**32) if i > 4 or k == i else x for k, x in enumerate(base)]
        marks.append((i, b"".join(x.to_bytes(4, "little") for x in own)))
    marks = spark.createDataFrame(marks, "doc_id long, signature binary")
    nodes = marks.selectExpr("7L node", "doc_id")
    rows = near_dedup.likely_nodes(nodes, marks, 0.8, node_size).collect()
    assert sorted(r.doc_id for r in rows) == [0, 1, 2, 3, 4] and len({r.node for r in rows}) == 1
