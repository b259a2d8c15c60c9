"""Words of whole texts as 64-bit hashes, computed for many texts at once.

A word is a run of bytes other than space, tab, newline, vertical tab, form
feed and carriage return. Hashing works on the joined UTF-8 bytes of a slice of
texts, so its cost follows the bytes and not the number of words.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

SLICE_CHARS = 1 << 20
_STEP = 0x9E3779B97F4A7C15
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def slices(texts: Sequence[str | None], limit: int = SLICE_CHARS) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts of about `limit` characters, whole texts only."""
    start = size = 0
    for i, text in enumerate(texts):
        n = len(text) if text else 0
        if i > start and size + n > limit:
            yield start, i
            start, size = i, 0
        size += n
    if start < len(texts):
        yield start, len(texts)


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, 4 * SLICE_CHARS)
        out = []
        for base in (_STEP, pow(_STEP, -1, 1 << 64)):
            p = np.full(size, base, np.uint64)
            p[0] = 1
            out.append(np.multiply.accumulate(p))
        if size > 4 * SLICE_CHARS:
            return out[0], out[1]
        _powers = out[0], out[1]
    return _powers


@dataclass(frozen=True)
class Words:
    """Word hashes of several texts; text i has the words first[i] to first[i + 1]."""

    hashes: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: bytes


def hash_words(texts: Sequence[str | None], fold: bool = True) -> Words:
    """Hash every word of the texts; `fold` lower-cases A to Z first."""
    parts = [(t or "").encode("utf-8", "replace") for t in texts]
    data = b" ".join(parts) + b" "
    if fold:
        data = data.lower()
    raw = np.frombuffer(data, np.uint8)
    power, inverse = _powers_to(len(raw))
    space = _SPACE[raw]
    before = np.empty_like(space)
    before[0] = True
    before[1:] = space[:-1]
    starts = np.flatnonzero(~space & before)
    ends = np.flatnonzero(space & ~before)
    total = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * power[:len(raw)], out=total[1:])
    hashes = mix((total[ends] - total[starts]) * inverse[starts])
    edges = np.zeros(len(parts) + 1, np.int64)
    np.cumsum([len(p) + 1 for p in parts], out=edges[1:])
    return Words(hashes, np.searchsorted(starts, edges), starts, ends, data)


def shingle_sets(words: Words, k: int) -> list[np.ndarray]:
    """Sorted distinct k-word shingles of each text.

    A text with fewer than k words has its whole word sequence as one shingle;
    a text without words has none.
    """
    h, n = words.hashes, len(words.hashes)
    whole = np.zeros(max(0, n - k + 1), np.uint64)
    with np.errstate(over="ignore"):
        for j in range(k):
            whole = whole * np.uint64(_STEP) + h[j:n - k + 1 + j] if n >= k else whole
        whole = mix(whole)
        out = []
        for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
            if b - a >= k:
                out.append(np.unique(whole[a:b - k + 1]))
            elif b > a:
                short = np.uint64(b - a)
                for x in h[a:b]:
                    short = short * np.uint64(_STEP) + x
                out.append(mix(np.array([short], np.uint64)))
            else:
                out.append(np.zeros(0, np.uint64))
    return out
