"""Near-duplicate documents by a chosen-path set similarity join.

Every document is its set of word shingles, with a signature of minwise tokens.
Several independent trees branch the documents by tokens that the path itself
chooses: a node holds the documents that agree on all tokens along its path, and
it has one or two children so that a pair at the similarity limit is expected to
share about one child. Nodes small enough are compared exhaustively on the full
sets; larger nodes branch on, unless their documents are so alike that branching does
not part them: these are compared in blocks. Exact copies of a set take part once. Signatures are
compared first, so that only documents likely to be similar have their full sets compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingframe.llm.components import connected_components, written
from filingframe.llm.setlinks import link_inside, link_sets, spanning
from filingframe.llm.words import hash_words, mix, shingle_sets, slices

SIGNATURE = 64
TREES = 10
FIRST_DEPTH = 2
NODE_SIZE = 1024
_FACTORS = mix(np.arange(1, SIGNATURE + 1, dtype=np.uint64)) | np.uint64(1)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """Minwise token of each non-empty set under every hash function."""
    starts = np.cumsum([0] + [len(s) for s in sets[:-1]])
    tokens = np.concatenate(sets)
    out = np.empty((len(sets), SIGNATURE), np.uint32)
    for k, factor in enumerate(_FACTORS):
        out[:, k] = np.minimum.reduceat((tokens * factor) >> np.uint64(32), starts)
    return out


def branch(node: np.ndarray, signature: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Children of each row's node: row positions and child node keys.

    The node decides which tokens its children look at, so all its documents agree
    on them; the expected number of children is 1 / similarity.
    """
    rows, keys = [], []
    for slot in range(2):
        choice = mix(node + np.uint64(slot + 1))
        here = np.arange(len(node))
        if slot:
            share = (choice >> np.uint64(11)).astype(np.float64) / 2.0**53
            here = np.flatnonzero(share < 1 / similarity - 1)
        token = (choice[here] % np.uint64(SIGNATURE)).astype(np.int64)
        rows.append(here)
        keys.append(mix(choice[here] + signature[here, token].astype(np.uint64)))
    return np.concatenate(rows), np.concatenate(keys)


def first_nodes(signature: np.ndarray, trees: int, similarity: float) -> list[list[int]]:
    """Nodes of each document at the first depth of every tree."""
    n = len(signature)
    rows = np.tile(np.arange(n), trees)
    node = np.repeat(mix(np.arange(trees, dtype=np.uint64) + np.uint64(1 << 20)), n)
    for _ in range(FIRST_DEPTH):
        picked, node = branch(node, signature[rows], similarity)
        rows = rows[picked]
    out: list[list[int]] = [[] for _ in range(n)]
    for row, key in zip(rows.tolist(), node.view(np.int64).tolist(), strict=True):
        out[row].append(key)
    return out


def _sketches(docs: DataFrame, shingle: int, trees: int, similarity: float) -> DataFrame:
    """Set size, set key, signature and first nodes of every document."""
    import xxhash

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column(0), batch.column(1).to_pylist()
            for a, b in slices(texts):
                sets = shingle_sets(hash_words(texts[a:b]), shingle)
                full = [i for i, s in enumerate(sets) if len(s)]
                keys = [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets]
                marks: list[bytes | None] = [None] * len(sets)
                nodes: list[list[int]] = [[] for _ in sets]
                if full:
                    signature = signatures([sets[i] for i in full])
                    for i, mark, own in zip(full, signature,
                                            first_nodes(signature, trees, similarity), strict=True):
                        marks[i], nodes[i] = mark.tobytes(), own
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(a, b - a), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array(keys, pa.binary()), pa.array(marks, pa.binary()),
                     pa.array(nodes, pa.list_(pa.int64()))],
                    ["doc_id", "n_shingles", "set_key", "signature", "nodes"])

    return docs.mapInArrow(sketched, "doc_id long, n_shingles long, set_key binary, "
                                     "signature binary, nodes array<long>")


def mostly_among(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose doc_id is in `ids`, and a few others.

    Each id sets a bit of a bitmap that every task gets, so that a join with the ids need
    not shuffle what belongs to other documents. There are 16 to 32 bits an id and at most
    16 MB; with more ids than that, more of the other documents stay.
    """
    n = ids.agg(F.approx_count_distinct("doc_id")).first()[0]
    size = 1 << min(27, max(15, (16 * n).bit_length()))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(size)) + 1
    bits = np.zeros((size >> 15, 1 << 12), np.uint8)
    for number, part in ids.groupBy(F.bitmap_bucket_number(place)).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position(place))).collect():
        bits[number - 1] = np.frombuffer(part, np.uint8)
    bits = bits.ravel()

    @F.arrow_udf("boolean")
    def held(places: pa.Array) -> pa.Array:
        at = places.to_numpy(zero_copy_only=False) - 1
        return pa.array((bits[at >> 3] >> (at & 7)) & 1 > 0)

    return docs.filter(held(place))


def _children(members: DataFrame, similarity: float) -> DataFrame:
    """One level further down for the documents of large nodes."""

    def branched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            node = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            signature = np.frombuffer(b"".join(batch.column(2).to_pylist()),
                                      np.uint32).reshape(-1, SIGNATURE)
            rows, keys = branch(node, signature, similarity)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.view(np.int64)), batch.column(1).take(pa.array(rows))],
                ["node", "doc_id"])

    return members.select("node", "doc_id", "signature").mapInArrow(
        branched, "node long, doc_id long")


def _tight(members: DataFrame, large: DataFrame, marks: DataFrame, similarity: float) -> DataFrame:
    """Those of the large nodes that branching does not make smaller for its cost.

    A level of branching changes the number of pairs to compare by the documents' mean
    similarity over the limit. The mean is taken to the node's first document; a first
    document unlike the others soon parts from them. Documents with equal signatures
    never part and have a mean of 1.
    """
    firsts = large.join(marks.select(F.col("doc_id").alias("low"), F.col("signature").alias("first")), "low")

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                one, other = (np.frombuffer(b"".join(batch.column(i).to_pylist()), np.uint32).reshape(-1, SIGNATURE)
                              for i in (1, 2))
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array((one == other).mean(axis=1))],
                                                 ["node", "same"])

    same = members.join(firsts.select("node", "first"), "node").join(marks, "doc_id").select(
        "node", "signature", "first").mapInArrow(compared, "node long, same double")
    return large.join(same.groupBy("node").agg(F.avg("same").alias("same")), "node").filter(
        F.col("same") >= similarity).drop("same")


def small_nodes(sketches: DataFrame, similarity: float, node_size: int) -> tuple[DataFrame, DataFrame | None]:
    """Members of the nodes of 2 to `node_size` documents, and of larger ones that do not split.

    The first are (node, doc_id), the second (node, n, doc_id) with the node's size n, or
    None if every node is small. All other nodes branch on.
    """
    marks = sketches.select("doc_id", "signature")
    members = sketches.select(F.explode("nodes").alias("node"), "doc_id")
    done, whole = [], []
    while True:
        sizes = members.groupBy("node").agg(
            F.count("*").alias("n"), F.min("doc_id").alias("low"),
            F.sum(F.xxhash64("doc_id").cast("decimal(38,0)")).alias("content")).filter("n > 1")
        sizes = written(sizes, "nodes")
        done.append(members.join(_unlike(sizes.filter(F.col("n") <= node_size)).select("node"), "node", "left_semi"))
        large = sizes.filter(F.col("n") > node_size)
        if large.isEmpty():
            break
        members = written(members.join(large.select("node"), "node", "left_semi"), "large-nodes")
        own = mostly_among(marks, members)
        tight = written(_tight(members, large, own, similarity), "tight-nodes")
        whole.append(members.join(_unlike(tight), "node").select("node", "n", "doc_id"))
        large = large.join(tight, "node", "left_anti").select("node")
        members = written(_children(members.join(large, "node", "left_semi").join(own, "doc_id"),
                                    similarity), "members")
    return reduce(DataFrame.union, done), reduce(DataFrame.union, whole) if whole else None


def _unlike(sizes: DataFrame) -> DataFrame:
    """One (node, n) of all nodes with the same documents."""
    return sizes.groupBy("n", "low", "content").agg(F.min("node").alias("node")).select("node", "n")


def _blocks(n: Column, size: int) -> Column:
    """Number of blocks of about half of `size` documents."""
    return F.ceil(2 * n / size)


def _block(count: Column) -> Column:
    return F.pmod(F.xxhash64("doc_id"), count)


def _numbers(count: Column) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), count - 1))


def with_representatives(whole: DataFrame, node_size: int) -> DataFrame:
    """(node, doc_id) of the blocks of large nodes, each with the same few documents of its node.

    These link the blocks of a node to each other.
    """
    blocks = _blocks(F.col("n"), node_size)
    chosen = whole.filter(F.pmod(F.xxhash64("doc_id", F.lit(1)), 4 * blocks) == 0)
    return whole.select("node", "doc_id", _block(blocks).alias("block")).union(
        chosen.select("node", "doc_id", _numbers(blocks))).distinct().select(
        F.xxhash64("node", "block").alias("node"), "doc_id")


def still_apart(whole: DataFrame, groups: DataFrame, node_size: int) -> DataFrame:
    """(node, doc_id) of blocks that hold every pair of a large node not yet in one group.

    The documents outside the node's most common group meet all of its documents.
    """
    placed = written(whole.join(groups.select(F.col("node").alias("doc_id"), "component"), "doc_id", "left")
                     .withColumn("component", F.coalesce("component", "doc_id")), "placed")
    common = placed.groupBy("node", "component").count().groupBy("node").agg(
        F.max(F.struct("count", "component"))["component"].alias("common"), F.sum("count").alias("n"),
        F.max("count").alias("most")).filter("n > most")
    rest = _blocks(F.col("n") - F.col("most"), node_size)
    placed = placed.drop("n").join(common, "node")
    blocks = _blocks(F.col("n"), node_size)
    return placed.select("node", "doc_id", _block(blocks).alias("block"), _numbers(rest).alias("other")).union(
        placed.filter("component != common").select(
            "node", "doc_id", _numbers(blocks), _block(rest))).distinct().select(
        F.xxhash64("node", "block", "other").alias("node"), "doc_id")


def least_agreeing(similarity: float, loss: float = 1e-6) -> int:
    """Tokens in which the signatures of a pair at the limit agree, but for a chance of `loss`."""
    missed = 0.0
    for n in range(SIGNATURE):
        missed += math.comb(SIGNATURE, n) * similarity**n * (1 - similarity)**(SIGNATURE - n)
        if missed > loss:
            return n
    return SIGNATURE


def likely_nodes(nodes: DataFrame, marks: DataFrame, similarity: float, node_size: int) -> DataFrame:
    """(node, doc_id) that still holds every pair of a node with signatures alike enough.

    Documents tied together by such pairs become one node, so each has its set compared
    once. Where that node would be too large, they keep the nodes they had.
    """
    least = least_agreeing(similarity)

    def alike(ids: list[int], packed: list[bytes]) -> list[tuple[int, int]]:
        signature = np.frombuffer(b"".join(packed), np.uint32).reshape(-1, SIGNATURE)
        if len(ids) == 2:
            return [(ids[0], ids[1])] if (signature[0] == signature[1]).sum() >= least else []
        same = np.zeros((len(ids), len(ids)), np.uint8)
        for token in signature.T:
            same += token[:, None] == token[None, :]
        return spanning(same >= least, ids)

    tied = written(connected_components(link_inside(
        nodes.join(mostly_among(marks, nodes), "doc_id").select("node", "doc_id", "signature"), alike), "a", "b"), "likely")
    large = tied.groupBy("component").count().filter(F.col("count") > node_size).select("component")
    return tied.join(large, "component", "left_anti").select(
        F.xxhash64("component").alias("node"), F.col("node").alias("doc_id")).union(
        nodes.join(tied.join(large, "component", "left_semi").select(F.col("node").alias("doc_id")),
                   "doc_id", "left_semi").select("node", "doc_id"))


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80,
                    trees: int = TREES, node_size: int = NODE_SIZE) -> DataFrame:
    """Set size and near-duplicate group of every document.

    Two documents are linked when 100 * intersection >= percent * union of their
    shingle sets; words are lower-cased (A to Z) and separated by white space. Each
    row gets `n_shingles`, `component_id` (the smallest doc_id reachable over links,
    itself included) and `kept` (it is that smallest one). Null and empty texts have
    no shingles and stay alone, rows with a null doc_id are not linked and are kept,
    repeated rows come back repeated, and columns other than doc_id and text are
    ignored. A pair at the limit is missed by all trees with a probability below
    one in a million at the first depth.
    """
    similarity = percent / 100
    own = docs.select(docs["doc_id"].cast("long"), docs["text"].cast("string"))
    sketches = written(_sketches(own, shingle, trees, similarity), "sketches")
    first = sketches.filter("set_key is not null and doc_id is not null").groupBy("set_key").agg(
        F.min("doc_id").alias("first_id"))
    one = written(sketches.join(first, "set_key").filter("doc_id = first_id")
                  .dropDuplicates(["doc_id"]).select("doc_id", "signature", "nodes"), "firsts")

    def linked(nodes: DataFrame) -> DataFrame:
        texts = mostly_among(own, nodes).dropDuplicates(["doc_id"])
        return link_sets(nodes, texts, shingle, percent)

    nodes, whole = small_nodes(one, similarity, node_size)
    nodes = likely_nodes(written(nodes, "nodes-to-compare"), one.select("doc_id", "signature"), similarity, node_size)
    if whole is not None:
        nodes = nodes.union(with_representatives(whole, node_size))
    groups = connected_components(linked(written(nodes, "small-nodes")), "a", "b")
    if whole is not None:
        apart = written(still_apart(whole, groups, node_size), "still-apart")
        if not apart.isEmpty():
            groups = connected_components(linked(apart).union(groups.select("node", "component")), "a", "b")
    roots = first.join(groups, F.col("first_id") == F.col("node"), "left").select(
        "set_key", F.coalesce("component", "first_id").alias("component_id"))
    return sketches.select("doc_id", "n_shingles", "set_key").join(roots, "set_key", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")
    ).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """The documents without those near to one with a smaller doc_id in their group."""
    gone = near_duplicates(docs, **options).filter("not kept").select("doc_id")
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)
