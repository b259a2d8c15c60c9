"""Exact set comparison inside bounded groups of documents."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingframe.llm.words import hash_words, shingle_sets, slices


def shingled(texts: DataFrame, shingle: int) -> DataFrame:
    """(nodes, doc_id, tokens): each text's distinct shingles as packed 64-bit hashes."""

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(2).to_pylist()
            for a, b in slices(values):
                sets = shingle_sets(hash_words(values[a:b]), shingle)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), batch.column(1).slice(a, b - a),
                     pa.array([s.tobytes() for s in sets], pa.binary())], ["nodes", "doc_id", "tokens"])

    return texts.select("nodes", "doc_id", "text").mapInArrow(packed, "nodes array<long>, doc_id long, tokens binary")


def forest(ids: list[int], packed: list[bytes], percent: int) -> list[tuple[int, int]]:
    """Links that connect what similar pairs connect, at most one for each set.

    All pairs are compared: tokens held by a single set cannot be shared, so the
    intersection counts are a product of the small matrix of shared tokens.
    """
    order = np.argsort(np.array(ids), kind="stable")
    sets = [np.frombuffer(packed[i], np.uint64) for i in order]
    ids = [ids[i] for i in order]
    n, sizes = len(sets), np.array([len(s) for s in sets])
    if n == 2:
        both = len(np.intersect1d(sets[0], sets[1], assume_unique=True))
        return [(ids[1], ids[0])] if 100 * both >= percent * (sizes.sum() - both) else []
    tokens, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row, shared = np.repeat(np.arange(n), sizes), times[column] > 1
    row, column = row[shared], (np.cumsum(times > 1) - 1)[column[shared]]
    inter, width = np.zeros((n, n), np.float32), int((times > 1).sum())
    turn = np.argsort(column, kind="stable")
    row, column = row[turn], column[turn]
    for low in range(0, width, 2048):
        a, b = np.searchsorted(column, (low, low + 2048))
        block = np.zeros((n, min(2048, width - low)), np.float32)
        block[row[a:b], column[a:b] - low] = 1
        inter += block @ block.T
    return spanning(100 * inter >= percent * (sizes[:, None] + sizes[None, :] - inter), ids)


def spanning(near: np.ndarray, ids: list[int]) -> list[tuple[int, int]]:
    """At most one link for each id, which together connect what the matrix connects."""
    left, links = np.ones(len(ids), bool), []
    for root in range(len(ids)):
        if not left[root]:
            continue
        left[root] = False
        edge = np.array([root])
        while len(edge):
            edge = np.flatnonzero(near[edge].any(axis=0) & left)
            left[edge] = False
            links += [(ids[i], ids[root]) for i in edge.tolist()]
    return links


def link_sets(nodes: DataFrame, texts: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Links (a, b) between documents of a node with similar shingle sets.

    `nodes` has (node, doc_id) with a bounded number of documents a node, `texts` a row for
    each document. Texts meet their nodes before the sets are made, as sets are larger.
    """
    own = nodes.groupBy("doc_id").agg(F.collect_list("node").alias("nodes"))
    sets = shingled(texts.join(own, "doc_id"), shingle)
    return link_inside(sets.select(F.explode("nodes").alias("node"), "doc_id", "tokens"),
                       lambda ids, sets: forest(ids, sets, percent))


def link_inside(rows: DataFrame, compare: Callable[[list[int], list[bytes]], list[tuple[int, int]]]) -> DataFrame:
    """Links (a, b) that `compare` finds in each node of (node, doc_id, bytes to compare).

    Rows come sorted by node, so a task holds one node at a time.
    """

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, ids, sets, out = None, [], [], []
        for batch in batches:
            for key, doc, tokens in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if key != node:
                    if len(ids) > 1:
                        out += compare(ids, sets)
                    node, ids, sets = key, [], []
                ids.append(doc)
                sets.append(tokens)
            if len(out) > 10_000:
                yield _pairs(out)
                out = []
        if len(ids) > 1:
            out += compare(ids, sets)
        yield _pairs(out)

    return rows.repartition("node").sortWithinPartitions("node").mapInArrow(linked, "a long, b long")


def _pairs(links: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)],
                                      ["a", "b"])
