"""Documents as token ids in compact binary files, and the way back.

Ids are packed in blocks. A block stores its smallest id once and the differences to it at
a width that suits most of them; the few that need more bits stand in an exception list.
The width comes from percentiles of the block's differences, whichever makes it smallest.

A file is a sequence of records, each closed by a newline byte:

    magic "PFR1" | part, start, documents, ids, blocks, payload bytes (6 x uint64)
    ids of the documents (int64) | 1 where that id is null (uint8) | tokens of each (uint64)
    where each block starts in the payload (uint64) | the blocks

    block: smallest id (uint32) | width (uint8) | exceptions (uint16)
           differences, low bits first | places (uint16) and differences (uint32) of exceptions

`part` numbers the range of documents that one task wrote, and `start` counts the tokens
before the record in that range. All numbers are little-endian.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from filingframe.llm.components import written

BLOCK = 1024
PERCENTILES = (50, 75, 90, 95, 99, 100)
RECORD_IDS = 1 << 20
RECORDS_PER_FILE = 32
CACHED_WORDS = 1_000_000
_MAGIC = b"PFR1"
_HEAD = struct.Struct("<4s6Q")
_BLOCK_HEAD = struct.Struct("<IBH")


def pack_block(ids: np.ndarray) -> bytes:
    """A block of at most BLOCK ids."""
    low = ids.min()
    rest = ids.astype("<u4") - low
    ranked = np.sort(rest)
    widths = {int(ranked[-(-len(rest) * p // 100) - 1]).bit_length() for p in PERCENTILES}
    outside = lambda width: len(rest) - int(np.searchsorted(ranked, (1 << width) - 1, "right"))
    width = min(widths, key=lambda w: w * len(rest) + 48 * outside(w))
    bits = np.unpackbits(rest.view(np.uint8), bitorder="little").reshape(-1, 32)[:, :width]
    places = np.flatnonzero(rest > (1 << width) - 1)
    return b"".join([_BLOCK_HEAD.pack(low, width, len(places)), np.packbits(bits, bitorder="little"),
                     places.astype("<u2"), rest[places]])


def unpack_block(data: memoryview, n: int) -> np.ndarray:
    """The `n` ids of a block."""
    low, width, outliers = _BLOCK_HEAD.unpack_from(data)
    at = _BLOCK_HEAD.size
    end = at + (n * width + 7) // 8
    bits = np.zeros((n, 32), np.uint8)
    bits[:, :width] = np.unpackbits(np.frombuffer(data[at:end], np.uint8), count=n * width, bitorder="little").reshape(n, width)
    rest = np.packbits(bits, bitorder="little").view("<u4")
    places = np.frombuffer(data, "<u2", outliers, end)
    rest[places] = np.frombuffer(data, "<u4", outliers, end + 2 * outliers)
    return rest + np.uint32(low)


@dataclass(frozen=True)
class Record:
    """A record in memory; ids are unpacked only where they are read."""

    part: int
    start: int
    doc_ids: list[int | None]
    lengths: np.ndarray
    blocks: np.ndarray
    payload: memoryview

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Ids from `start` to before `stop`, counted from the start of the record."""
        total, first = int(self.lengths.sum()), start // BLOCK
        found = [unpack_block(self.payload[int(self.blocks[b]):], min(BLOCK, total - b * BLOCK))
                 for b in range(first, -(-stop // BLOCK))]
        return np.concatenate([np.zeros(0, "<u4"), *found])[start - first * BLOCK:stop - first * BLOCK]


def pack_record(part: int, start: int, doc_ids: list[int | None], texts: list[bytes]) -> bytes:
    """A record of whole documents, each given as its little-endian 32-bit ids."""
    ids = np.frombuffer(b"".join(texts), "<u4")
    blocks = [pack_block(ids[i:i + BLOCK]) for i in range(0, len(ids), BLOCK)]
    starts = np.concatenate([[0], np.cumsum([len(b) for b in blocks])])
    head = _HEAD.pack(_MAGIC, part, start, len(doc_ids), len(ids), len(blocks), starts[-1])
    return b"".join([head, np.array([i or 0 for i in doc_ids], "<i8"), np.array([i is None for i in doc_ids], np.uint8),
                     np.array([len(t) // 4 for t in texts], "<u8"), starts[:-1].astype("<u8"), *blocks])


def read_records(content: bytes) -> Iterator[Record]:
    """All records of a file."""
    data, at = memoryview(content), 0
    while at < len(data):
        magic, part, start, docs, _, blocks, size = _HEAD.unpack_from(data, at)
        if magic != _MAGIC:
            raise ValueError(f"no record at byte {at}")
        at += _HEAD.size
        ids, missing = np.frombuffer(data, "<i8", docs, at), np.frombuffer(data, np.uint8, docs, at + 8 * docs)
        lengths = np.frombuffer(data, "<u8", docs, at + 9 * docs).astype(np.int64)
        at += 17 * docs
        starts = np.frombuffer(data, "<u8", blocks, at)
        at += 8 * blocks
        yield Record(part, start, [None if m else int(i) for i, m in zip(ids, missing, strict=True)], lengths, starts,
                     data[at:at + size])
        at += size + 1


class WordIds(dict):
    """Ids of a word as bytes, taken from the tokenizer on first use.

    A full stop or comma after a letter is looked up apart, as more words are then known.
    """

    def __init__(self, tokenizer: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer)

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        if word[-1:] in b".," and word[-2:-1].isalpha():
            ids = self[word[:-1]] + self[word[-1:]]
        else:
            ids = self.whole(word)
        self[word] = ids
        return ids

    def whole(self, text: bytes) -> bytes:
        """Ids of a text encoded in one piece."""
        found = self.tokenizer.encode(text.decode("utf-8", "replace"), add_special_tokens=False).ids
        return np.array(found, "<u4").tobytes()


@lru_cache(maxsize=1)
def word_ids(tokenizer: str) -> WordIds:
    """The words met so far by this worker process, which runs many tasks."""
    return WordIds(tokenizer)


def default_tokenizer_path() -> str:
    """The tokenizer with 49,000 ids in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int, by_word: bool = False,
                      record_ids: int = RECORD_IDS) -> None:
    """Write the ids of all documents (doc_id, text) in ascending order of doc_id under `path`.

    Each document ends with `end_id`, so an empty or null text has that id only. Null ids
    come first, and documents that share an id are ordered by a hash of their text. Other
    columns are ignored. With `by_word` each task encodes a repeated word once; that suits
    tokenizers that drop white space and part letters from the marks after them. A record is
    closed once it holds `record_ids` ids.

    The files go through Spark's text writer and so to any store it can write to.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        tokenizer = f.read()
    end = np.array([end_id], "<u4").tobytes()

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, part = word_ids(tokenizer), TaskContext.get().partitionId()
        doc_ids, texts, start, size = [], [], 0, 0
        record = lambda: pa.RecordBatch.from_arrays(
            [pa.array([pack_record(part, start, doc_ids, texts)], pa.binary())], ["value"])
        for batch in batches:
            for doc_id, text in zip(*batch.columns[:2], strict=True):
                text = text.as_py()
                ids = (b"".join(map(words.__getitem__, text.split())) if by_word else words.whole(text)) + end
                doc_ids.append(doc_id.as_py())
                texts.append(ids)
                size += len(ids) // 4
                if size >= record_ids:
                    yield record()
                    doc_ids, texts, start, size = [], [], start + size, 0
        if texts:
            yield record()

    rows = docs.select(docs["doc_id"].cast("long").alias("doc_id"),
                       F.coalesce(docs["text"].cast("string"), F.lit("")).cast("binary").alias("text"))
    order = "doc_id", F.xxhash64("text")
    rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(packed, "value binary").select(
        F.col("value").cast("string")).write.option("lineSep", "\n").option(
        "maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def read_token_files(spark: SparkSession, path: str, with_ids: bool = False) -> DataFrame:
    """Every document of the files under `path`: doc_id, start, n_tokens, ids_crc32.

    `start` counts the tokens of all documents before it, and the checksum covers its ids as
    little-endian 32-bit integers. `with_ids` adds the ids themselves. A file is read by
    one task; an empty folder gives no rows.
    """
    kinds = [("doc_id", pa.int64()), ("part", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()),
             ("ids_crc32", pa.int64()), ("ids", pa.list_(pa.int64()))][:6 if with_ids else 5]
    schema = "doc_id long, part long, start long, n_tokens long, ids_crc32 long" + ", ids array<long>" * with_ids

    def opened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                for record in read_records(content.as_py()):
                    ids = record.ids(0, int(record.lengths.sum()))
                    starts = np.cumsum(record.lengths) - record.lengths
                    parts = np.split(ids, starts[1:])
                    columns = [record.doc_ids, [record.part] * len(parts), record.start + starts, record.lengths,
                               [zlib.crc32(p) for p in parts], parts][:len(kinds)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, kind) for c, (_, kind) in zip(columns, kinds, strict=True)],
                        [name for name, _ in kinds])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content")
    found = written(files.mapInArrow(opened, schema), "token-index")
    totals = found.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    before = F.sum("total").over(Window.orderBy("part")) - F.col("total")
    return found.join(totals.select("part", before.alias("before")), "part").select(
        "doc_id", (F.col("start") + F.col("before")).alias("start"), *found.columns[3:])
