"""How differently the sources of one language use its terms.

Terms are counted per source and kept where enough documents of the language use
them. Each source gives every kept term a smoothed share; two sources are as far
apart as their shares differ over all terms.

The kept terms form an index from term to the sources that use it. In a block of that
index each source scatters its own terms into one accumulator with a place for every
other source, so no pair of sources is written per term. Terms that a source lacks still
have a small share, its baseline, which is added for all terms at once.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filingframe.llm.components import written

MIN_DOCUMENTS = 30
SMOOTHING = 5
SCALE = 1_000_000_000
TOP_TERMS = 50
BLOCK_POSTINGS = 500_000
HELD_TERMS = 300_000

# Letters A to Z become lower case, other ASCII characters separate terms.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))


def term_counts(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, n_docs): uses of each term and documents with it, per lang and source.

    Counts are added up in each task before they are shuffled, so a common term costs a
    row per task and not per document.
    """
    schema = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.binary()),
                        ("n", pa.int64()), ("n_docs", pa.int64())])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uses, holders = defaultdict(Counter), defaultdict(Counter)

        def flushed() -> Iterator[pa.RecordBatch]:
            for (lang, source), terms in uses.items():
                found, n = list(terms), len(terms)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * n, pa.string()), pa.array([source] * n, pa.string()),
                     pa.array(found, pa.binary()), pa.array(terms.values(), pa.int64()),
                     pa.array(map(holders[lang, source].__getitem__, found), pa.int64())], schema=schema)
            uses.clear()
            holders.clear()

        for batch in batches:
            for lang, source, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                terms = text.translate(_LETTERS).split()
                uses[lang, source].update(terms)
                holders[lang, source].update(set(terms))
            if sum(map(len, uses.values())) > HELD_TERMS:
                yield from flushed()
        yield from flushed()

    rows = docs.select(*_group(docs), F.coalesce(docs["text"].cast("string"), F.lit("")).cast("binary").alias("text"))
    return rows.mapInArrow(counted, "lang string, source string, term binary, n long, n_docs long").groupBy(
        "lang", "source", F.col("term").cast("string").alias("term")).agg(
        F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))


def _group(docs: DataFrame) -> list[Column]:
    return [F.coalesce(docs[c].cast("string"), F.lit("")).alias(c) for c in ("lang", "source")]


def _share(count: Column | str, total: Column | str, terms: Column | str) -> Column:
    """Smoothed share of a term in whole units of 1 / SCALE, exact at any size."""
    part = (F.lit(count) if isinstance(count, int) else F.col(count)) + SMOOTHING
    whole = F.col(total) + SMOOTHING * F.col(terms)
    exact = part.cast("decimal(20,0)") * F.lit(SCALE).cast("decimal(10,0)")
    return 1 + F.call_function("div", exact, whole.cast("decimal(20,0)"))


def block_distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distance of each two sources of a language over one block of its terms.

    Rows without a term list all sources of the language with their baselines. A source
    first meets every other one as if it lacked all of the block's terms; where it does
    hold one, the place in the accumulator is put right. Numbers stay whole and below
    2**53, so sums in doubles are exact. Each pair comes in two parts, to be added up.
    """
    block = pa.Table.from_batches(batches)
    heads, uses = (block.filter(f(block["term"])).combine_chunks() for f in (pc.is_null, pc.is_valid))
    names, base = pc.cast(heads["source"], pa.string()).combine_chunks(), heads["share"].to_numpy()
    peer = pc.index_in(uses["source"], names).to_numpy()
    codes = uses["term"].combine_chunks()
    codes = codes.combine_chunks() if isinstance(codes, pa.ChunkedArray) else codes
    term = codes.dictionary_encode().indices.to_numpy(zero_copy_only=False)
    order = np.argsort(term, kind="stable")
    term, peer, share = term[order], peer[order], uses["share"].to_numpy()[order]
    n_terms = int(term[-1]) + 1 if len(term) else 0
    first = np.searchsorted(term, np.arange(n_terms + 1))
    own, begin = np.argsort(peer, kind="stable"), np.searchsorted(np.sort(peer), np.arange(len(base) + 1))
    lang, everyone = heads["lang"][0].as_py() if len(base) else None, np.arange(len(base))
    for me in everyone:
        mine = own[begin[me]:begin[me + 1]]
        apart = np.abs(base[me] - base)
        ranked = np.sort(share[mine])
        sums = np.concatenate([[0], np.cumsum(ranked)])
        below = np.searchsorted(ranked, base)
        total = base * below - sums[below] + sums[-1] - sums[below] - base * (len(mine) - below)
        total += np.where(everyone > me, n_terms - len(mine), -len(mine)) * apart
        size = first[term[mine] + 1] - first[term[mine]]
        at = np.arange(size.sum()) + np.repeat(first[term[mine]] - np.cumsum(size) + size, size)
        mine_too, at = np.repeat(share[mine], size)[peer[at] > me], at[peer[at] > me]
        other, theirs = peer[at], share[at]
        change = (np.abs(mine_too - theirs) - np.abs(mine_too - base[other])
                  - np.abs(base[me] - theirs) + apart[other])
        total += np.bincount(other, change, len(base)).astype(np.int64)
        rest, me_again = names.take(pa.array(everyone[everyone != me])), pa.array([names[me].as_py()] * (len(base) - 1))
        later = pa.array(everyone[everyone != me] > me)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(rest), pa.string()), pc.if_else(later, me_again, rest),
             pc.if_else(later, rest, me_again), pa.array(total[everyone != me])], ["lang", "a", "b", "value"])


def source_divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS,
                      block_postings: int = BLOCK_POSTINGS) -> DataFrame:
    """Per source: its distance to every other source of the language, and its most typical terms.

    Rows are (lang, source, part, item, value, rank). In part `pair` the item is another
    source and the value their distance over all kept terms; in part `term` it is a term
    that the source uses more than its language does, the `top_terms` strongest ones.
    Shares are whole billionths. Equal values rank by item. Null texts, languages and
    sources count as empty ones, repeated rows count each time, documents need no id and
    other columns are ignored. A language without kept terms has distances of 0.
    """
    counts = term_counts(docs)
    index = written(counts.groupBy("lang", "term").agg(
        F.sum("n_docs").alias("n_docs"), F.sum("n").alias("in_lang"),
        F.collect_list(F.struct("source", "n")).alias("uses")).filter(F.col("n_docs") >= min_documents), "term-index")
    uses = index.select("lang", "term", "in_lang", F.inline("uses"))
    langs = index.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("in_lang").alias("lang_total"))
    sources = written(
        docs.select(*_group(docs)).distinct()
        .join(uses.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
        .join(langs, "lang", "left").fillna(0, ["total", "terms", "lang_total"]), "term-sources")
    shares = uses.join(sources, ["lang", "source"]).select(
        "lang", "source", "term", _share("n", "total", "terms").alias("share"),
        _share("in_lang", "lang_total", "terms").alias("usual"))

    blocks = 1 + (index.agg(F.sum(F.size("uses"))).first()[0] or 0) // block_postings
    baseline = F.when(F.col("terms") > 0, _share(0, "total", "terms")).otherwise(0)
    parts = shares.select("lang", F.pmod(F.xxhash64("term"), F.lit(blocks)).alias("block"), "source", "term",
                          "share").unionByName(sources.select(
        "lang", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"), "source",
        F.lit(None).cast("string").alias("term"), baseline.cast("long").alias("share")))
    distances = parts.groupBy("lang", "block").applyInArrow(
        block_distances, "lang string, a string, b string, value long").groupBy("lang", "a", "b").agg(
        F.sum("value").alias("value"))
    pairs = distances.select("lang", F.inline(F.array(*(
        F.struct(F.col(x).alias("source"), F.col(y).alias("item")) for x, y in ("ab", "ba")))), "value")
    typical = shares.filter("share > usual").select(
        "lang", "source", F.col("term").alias("item"), (F.col("share") - F.col("usual")).alias("value"))

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return pairs.select("*", F.lit("pair").alias("part"), rank.alias("rank")).select(columns).union(
        typical.select("*", F.lit("term").alias("part"), rank.alias("rank")).filter(
            F.col("rank") <= top_terms).select(columns))
