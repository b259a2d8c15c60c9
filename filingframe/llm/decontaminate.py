"""Finding benchmark items inside documents, by embedding edit distance into Hamming distance.

A random walk over a word sequence repeats or consumes words by coin flips that
depend on the word, so two sequences a few edits apart give strings that agree in
most places. Sampling some places of the walk makes a hash that near sequences
share; this is repeated to reach the recall wanted. It runs over item-sized windows
of every document, and candidates are verified by exact edit distance over words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from filingframe.llm.components import without
from filingframe.llm.words import hash_words, mix, slices

MIN_WORDS = 5
REPEATS, SAMPLES = 16, 3
BLOCK_ITEMS = 10_000
_TABLE_BITS = 20


@dataclass(frozen=True)
class SizeClass:
    """Items of about one length: words padded with zeros, and hashes of their walks."""

    size: int
    ids: np.ndarray
    lengths: np.ndarray
    words: np.ndarray
    allowed: np.ndarray
    keys: list[tuple[np.ndarray, np.ndarray]]


def walk_keys(words: np.ndarray, start: np.ndarray, end: np.ndarray, size: int, repeat: int) -> np.ndarray:
    """Hash of the sampled places of one random walk from each start; past the end is a pad."""
    rng = np.random.default_rng([size, repeat])
    places = set(rng.choice(max(size, SAMPLES), SAMPLES, replace=False).tolist())
    at, key = start.copy(), np.zeros(len(start), np.uint64)
    for place in range(max(places) + 1):
        word = np.where(at < end, words[np.minimum(at, len(words) - 1)], np.uint64(0))
        if place in places:
            key = mix(key + word)
        coin = np.uint64(int(rng.integers(1, 1 << 62)) * 2 + 1)
        at += ((word * coin) >> np.uint64(63)).astype(np.int64)
    return key


def prepare(items: list[tuple[int, str]], percent: int) -> list[SizeClass]:
    """Items grouped by length, each class up to an eighth longer than its shortest."""
    hashed = hash_words([text for _, text in items])
    sizes = np.diff(hashed.first)
    order, out = [i for i in np.argsort(sizes, kind="stable").tolist() if sizes[i] >= MIN_WORDS], []
    while order:
        size = int(sizes[order[0]])
        own = [i for i in order if sizes[i] <= size + size // 8]
        order = order[len(own):]
        lengths = sizes[own]
        words = np.zeros((len(own), int(lengths.max())), np.uint64)
        for row, i in enumerate(own):
            words[row, :lengths[row]] = hashed.hashes[hashed.first[i]:hashed.first[i + 1]]
        keys = []
        for repeat in range(REPEATS):
            key = walk_keys(hashed.hashes, hashed.first[own], hashed.first[np.array(own) + 1], size, repeat)
            turn = np.argsort(key, kind="stable")
            keys.append((key[turn], turn))
        out.append(SizeClass(size, np.array([items[i][0] for i in own]), lengths, words,
                             lengths * (100 - percent) // 100, keys))
    return out


def edit_distance(item: np.ndarray, text: np.ndarray, start: np.ndarray, end: np.ndarray, most: int) -> np.ndarray:
    """Fewest word edits that turn the item into text from each start, over all text ends."""
    width = len(item) + most
    at = start[:, None] + np.arange(width)
    window = np.where(at < end[:, None], text[np.minimum(at, len(text) - 1)], np.uint64(0))
    steps = np.arange(width + 1)
    row = np.broadcast_to(steps, (len(start), width + 1))
    for i, word in enumerate(item, 1):
        new = np.empty_like(row)
        new[:, 0] = i
        new[:, 1:] = np.minimum(row[:, 1:] + 1, row[:, :-1] + (window != word))
        row = np.minimum.accumulate(new - steps, axis=1) + steps
    return row.min(axis=1)


def find_items(classes: list[SizeClass], texts: list[str | None]) -> list[tuple[int, int, int, int]]:
    """(text position, item id, first word, edits): the best place of each item in each text."""
    hashed = hash_words(texts)
    words, first = hashed.hashes, hashed.first
    if not len(words):
        return []
    ends, short = np.repeat(first[1:], np.diff(first)), (words >> np.uint64(64 - _TABLE_BITS)).astype(np.int32)
    best: dict[tuple[int, int], tuple[int, int]] = {}
    for c in classes:
        # A place can only start an item if enough words from there on are words of the items.
        table = np.zeros(1 << _TABLE_BITS, bool)
        table[(c.words[c.words > 0] >> np.uint64(64 - _TABLE_BITS)).astype(np.int32)] = True
        seen = np.zeros(len(words) + c.size + 1, np.int32)
        np.cumsum(table[short], out=seen[1:len(words) + 1])
        seen[len(words) + 1:] = seen[len(words)]
        most = int(c.allowed.max())
        start = np.flatnonzero(seen[c.size:c.size + len(words)] - seen[:len(words)] >= c.size - most)
        if not len(start):
            continue
        found = []
        for repeat, (keys, turn) in enumerate(c.keys):
            own = walk_keys(words, start, ends[start], c.size, repeat)
            low, high = np.searchsorted(keys, own), np.searchsorted(keys, own, "right")
            hit = np.flatnonzero(high > low)
            times = (high - low)[hit]
            offset = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
            found.append(turn[np.repeat(low[hit], times) + offset] * len(words) + np.repeat(start[hit], times))
        pairs = np.unique(np.concatenate(found))
        item, place = pairs // len(words), pairs % len(words)
        for i in np.unique(item).tolist():
            at = place[item == i]
            edits = edit_distance(c.words[i, :c.lengths[i]], words, at, ends[at], int(c.allowed[i]))
            for p, e in zip(at[edits <= c.allowed[i]].tolist(), edits[edits <= c.allowed[i]].tolist(), strict=True):
                text = int(np.searchsorted(first, p, "right")) - 1
                key, value = (text, int(c.ids[i])), (e, p - int(first[text]))
                best[key] = min(best.get(key, value), value)
    return [(text, item, place, edits) for (text, item), (edits, place) in sorted(best.items())]


def _blocks(items: DataFrame, size: int) -> Iterator[list[tuple[int, str]]]:
    block: list[tuple[int, str]] = []
    for row in items.select(items["item_id"].cast("long"), items["text"].cast("string")).filter(
            "item_id is not null and text is not null").dropDuplicates().toLocalIterator():
        block.append((row[0], row[1]))
        if len(block) == size:
            yield block
            block = []
    if block:
        yield block


def benchmark_matches(docs: DataFrame, items: DataFrame, percent: int = 80) -> DataFrame:
    """(doc_id, item_id, first_word, edits) for every item that a document holds.

    An item is held where some stretch of the text is within (100 - percent)% of the
    item's words in word edits; A to Z are lower-cased. The best place counts, the
    earlier one in a tie. Items are the stated query set and are taken in blocks of
    10,000, each compared with all documents. Items without an id or with fewer than
    five words are left out, as they would match ordinary prose. Null and empty texts
    hold nothing; repeated rows and null ids of documents come back as they are.
    """
    own = docs.select(docs["doc_id"].cast("long"), docs["text"].cast("string"))
    schema = "doc_id long, item_id long, first_word long, edits long"
    out = docs.sparkSession.createDataFrame([], schema)

    def search(block: list[tuple[int, str]]) -> DataFrame:
        classes = prepare(block, percent)

        def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids, texts = batch.column(0), batch.column(1).to_pylist()
                for a, b in slices(texts):
                    rows = find_items(classes, texts[a:b])
                    yield pa.RecordBatch.from_arrays(
                        [ids.take(pa.array([a + r[0] for r in rows], pa.int64())),
                         *(pa.array([r[i] for r in rows], pa.int64()) for i in (1, 2, 3))],
                        ["doc_id", "item_id", "first_word", "edits"])

        return own.mapInArrow(found, schema)

    for block in _blocks(items, BLOCK_ITEMS):
        out = out.union(search(block))
    return out


def drop_contaminated(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """The documents that hold no benchmark item, all columns as they were.

    Each row is judged by its own text, also where ids are null or repeated.
    """
    return without(docs, lambda rows: benchmark_matches(rows, items, **options))
