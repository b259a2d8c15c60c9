"""Hard negatives for contrastive training: rows of another label that score nearly as high as a positive.

Scores are exact integer inner products. The components of several candidates are biased
to be no less than 0 and packed into separated fields of one wide integer. Multiplying it
once by each component of an anchor scores all of them; the fields are then taken apart.
The wide integer stays below 2**53, which a double holds exactly, so the products run as
one matrix multiplication.

Anchors meet all rows block by block, so a task holds one block of each.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filingframe.llm.components import written

SCALE = 256
EXACT_BITS = 53
ROWS_PER_BLOCK = 1 << 15
ANCHORS_PER_BLOCK = 1 << 16
ANCHORS_AT_ONCE = 64
LEAST, MOST = -(1 << 63), (1 << 63) - 1


@dataclass(frozen=True)
class Packed:
    """Candidates packed `fields` to a column; without fields, the plain components."""

    columns: np.ndarray
    fields: int
    width: int
    low: int
    n: int


def pack(candidates: np.ndarray, anchor_size: int) -> Packed:
    """Pack integer vectors for anchors whose absolute components add up to at most `anchor_size`."""
    n, dims = candidates.shape
    low, high = (int(candidates.min()), int(candidates.max())) if candidates.size else (0, 0)
    width = (anchor_size * (high - low)).bit_length() + 1
    fields = EXACT_BITS // width
    if fields < 1:
        return Packed(candidates.T.copy(), 0, 0, 0, n)
    padded = np.full((-(-n // fields) * fields, dims), low, np.int64)
    padded[:n] = candidates
    places = np.int64(1) << (width * np.arange(fields, dtype=np.int64))
    wide = ((padded - low).reshape(-1, fields, dims) * places[:, None]).sum(axis=1)
    return Packed(wide.T.astype(np.float64), fields, width, low, n)


def scores(anchors: np.ndarray, packed: Packed) -> np.ndarray:
    """Inner products of integer anchors (rows) with all packed candidates (columns)."""
    if not packed.fields:
        return anchors @ packed.columns
    shift = packed.width * np.arange(packed.fields, dtype=np.int64)
    half = np.int64(1) << (packed.width - 1)
    products = (anchors.astype(np.float64) @ packed.columns).astype(np.int64) + (half << shift).sum()
    parts = (products[:, :, None] >> shift) & ((np.int64(1) << packed.width) - 1)
    plain = parts.reshape(len(anchors), -1)[:, :packed.n] - half
    return plain + packed.low * anchors.sum(axis=1, keepdims=True)


def best_within(row: np.ndarray, lows: np.ndarray, highs: np.ndarray, k: int) -> Iterator[np.ndarray]:
    """For each band, places of the `k` greatest scores in it; earlier places first among equals."""
    if not len(lows):
        return
    least, sure = lows.min(), row[row <= highs.min()]
    if len(sure) > k:
        least = max(least, np.partition(sure, len(sure) - k)[len(sure) - k])
    near = np.flatnonzero((row >= least) & (row <= highs.max()))
    near = near[np.argsort(-row[near], kind="stable")]
    for low, high in zip(lows, highs, strict=True):
        yield near[(row[near] >= low) & (row[near] <= high)][:k]


def _components(column: pa.ChunkedArray) -> np.ndarray:
    """Vectors as rows of whole numbers; shorter ones end in zeros."""
    column = column.combine_chunks()
    length = column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    values = np.floor(SCALE * column.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    out = np.zeros((len(length), length.max(initial=0)), np.int64)
    out[np.arange(out.shape[1]) < length[:, None]] = values
    return out


def _search(same_label: bool, k: int):
    """Best rows of one block for each band of each anchor of another block."""

    def search(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        rows = rows.sort_by("vec_id")
        vectors, seekers = _components(rows["embedding"]), _components(anchors["embedding"])
        dims = max(vectors.shape[1], seekers.shape[1])
        vectors, seekers = (np.pad(v, ((0, 0), (0, dims - v.shape[1]))) for v in (vectors, seekers))
        ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
        own, keys, bands = anchors["label"].to_numpy(), anchors["anchor"].to_numpy(), anchors["bands"].to_pylist()
        size = int(np.abs(seekers).sum(axis=1).max(initial=0))
        out: list[list[np.ndarray]] = [[], [], [], []]
        together = ((labels == x, own == x) for x in np.unique(own)) if same_label else [(labels == labels, own == own)]
        for among, mine in (tuple(map(np.flatnonzero, x)) for x in together):
            packed = pack(vectors[among], size)
            for start in range(0, len(mine) if len(among) else 0, ANCHORS_AT_ONCE):
                some = mine[start:start + ANCHORS_AT_ONCE]
                table = scores(seekers[some], packed)
                if not same_label:
                    table[own[some][:, None] == labels] = LEAST
                for at, row in zip(some, table, strict=True):
                    lows, highs = np.array([(b["low"], b["high"]) for b in bands[at]], np.int64).reshape(-1, 2).T
                    for band, found in enumerate(best_within(row, lows, highs, k)):
                        for values, x in zip(out, (np.full(len(found), keys[at]), np.full(len(found), band),
                                                   ids[among[found]], row[found]), strict=True):
                            values.append(x)
        return pa.table({name: pa.array(np.concatenate(x) if x else [], pa.int64())
                         for name, x in zip(("anchor", "band", "vec_id", "score"), out, strict=True)})

    return search


def _nearest(rows: DataFrame, anchors: DataFrame, same_label: bool, k: int, blocks: tuple[int, int]) -> DataFrame:
    """(anchor, band, vec_id, score, rank): the first `k` rows in each band of each anchor."""
    n_rows, n_anchors = (F.lit(n).cast("long") for n in blocks)
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), n - 1))
    left = rows.withColumn("row_block", F.monotonically_increasing_id() % n_rows).withColumn("anchor_block", every(n_anchors))
    right = anchors.withColumn("anchor_block", F.col("anchor") % n_anchors).withColumn("row_block", every(n_rows))
    found = left.groupBy("row_block", "anchor_block").cogroup(right.groupBy("row_block", "anchor_block")).applyInArrow(
        _search(same_label, k), "anchor long, band long, vec_id long, score long")
    order = Window.partitionBy("anchor", "band").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, every: int = 100, positives: int = 5, negatives: int = 10,
                   percent: tuple[int, int] = (30, 90), rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """Hard negatives of every anchor and positive, from (vec_id, embedding, label).

    Anchors are the rows whose vec_id is divisible by `every`; their positives are the
    best other rows of the same label. A negative has another label and a score within
    `percent` of the positive's. Higher scores come first, then smaller ids. Returns
    anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    Components count in whole 256ths, rounded down, and scores must fit a long. Rows
    with a null id, label or vector or with a null or infinite component or one that is
    no number take no part. A shorter vector counts as filled up with zeros. Repeated
    rows count each time, so a copy of an anchor can be its positive. Other columns are ignored.
    """
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    rows = vectors.select(
        vectors["vec_id"].cast("long"), vectors["label"].cast("long"),
        vectors["embedding"].alias("embedding")).dropna().filter(~F.exists("embedding", bad))
    any_score = F.array(F.struct(F.lit(LEAST).alias("low"), F.lit(MOST).alias("high")))
    whole = lambda x: F.floor(x.cast("double") * SCALE)
    anchors = written(rows.filter(F.col("vec_id") % every == 0).select(
        F.monotonically_increasing_id().alias("anchor"), "*",
        F.aggregate("embedding", F.lit(0).cast("long"), lambda sum, x: sum + whole(x) * whole(x)).alias("own_score"),
        any_score.alias("bands")), "anchors")
    blocks = 1 + rows.count() // rows_per_block, 1 + anchors.count() // ANCHORS_PER_BLOCK

    ranked = F.struct((-F.col("score")).alias("order"), "vec_id")
    itself = F.array_position("all", F.struct((-F.col("own_score")).alias("order"), F.col("anchor_id").alias("vec_id")))
    others = F.filter("all", lambda _, i: (i + 1 != itself))
    positive = lambda p: F.struct(p["vec_id"].alias("positive_id"), (-p["order"]).alias("positive_score"))
    found = written(
        _nearest(rows, anchors, True, positives + 1, blocks).groupBy("anchor").agg(
            F.array_sort(F.collect_list(ranked)).alias("all"))
        .join(anchors.select("anchor", F.col("vec_id").alias("anchor_id"), "own_score"), "anchor")
        .select("anchor", "anchor_id", F.transform(F.slice(others, 1, positives), positive).alias("positives")),
        "positives")

    hundredth = lambda x: F.call_function("div", x - F.pmod(x, F.lit(100)), F.lit(100))
    band = lambda p: F.struct((-hundredth(-percent[0] * p["positive_score"])).alias("low"),
                              hundredth(percent[1] * p["positive_score"]).alias("high"))
    seekers = anchors.drop("bands").join(found, "anchor").withColumn("bands", F.transform("positives", band))
    return _nearest(rows, seekers.select(anchors.columns), False, negatives, blocks).join(
        found.select("anchor", "anchor_id", F.posexplode("positives").alias("band", "p")), ["anchor", "band"]).select(
        "anchor_id", "p.positive_id", "rank", F.col("vec_id").alias("negative_id"), "p.positive_score",
        F.col("score").alias("negative_score"))
