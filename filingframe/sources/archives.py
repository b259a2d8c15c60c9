"""Quarterly archives: one zip per delivery batch holding four tab-separated members.

Archives are read with the ``binaryFile`` source, filtered by the batch in
their file name before any content is read, and unpacked in parallel where
they are read: a zip cannot be split, so each file is one input split, and
nothing moves archive bytes through a shuffle. Python only unzips and splits lines; the fields are matched
to columns by header name and typed on the JVM side, so archives whose
columns come in different orders load alike. The unpacked lines are staged
once as Parquet, which cuts the lineage before the four tables are written.
"""

from __future__ import annotations

import io
import re
import uuid
import zipfile
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from filingframe.schemas import RAW_TABLES, without
from filingframe.session import path_exists, settings
from filingframe.sources.tables import write_batches

MEMBERS = {"sub.txt": "sub", "num.txt": "num", "pre.txt": "pre", "tag.txt": "tag"}
BATCH_IN_NAME = r"(\d{4}q[1-4])\.zip$"
LINES_PER_BATCH = 20000

STAGED = T.StructType([
    T.StructField("member", T.StringType()),
    T.StructField("batch", T.StringType()),
    T.StructField("header", T.StringType()),
    T.StructField("line", T.StringType()),
])


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stream the listed members of each archive as (member, batch, header, line) rows."""
    for rb in batches:
        labels = rb.column("batch").to_pylist()
        for content, label in zip(rb.column("content"), labels):
            with zipfile.ZipFile(pa.BufferReader(content.as_buffer())) as zf:
                for info in zf.infolist():
                    if info.filename not in MEMBERS:
                        continue
                    with zf.open(info) as fh:
                        text = io.TextIOWrapper(fh, encoding="utf-8", newline="\n")
                        header = text.readline().rstrip("\n")
                        lines: list[str] = []
                        for raw in text:
                            lines.append(raw[:-1] if raw.endswith("\n") else raw)
                            if len(lines) >= LINES_PER_BATCH:
                                yield _batch(info.filename, label, header, lines)
                                lines = []
                        if lines:
                            yield _batch(info.filename, label, header, lines)


def _batch(member: str, label: str, header: str, lines: list[str]) -> pa.RecordBatch:
    n = len(lines)
    return pa.RecordBatch.from_arrays(
        [pa.array([member] * n, pa.string()), pa.array([label] * n, pa.string()),
         pa.array([header] * n, pa.string()), pa.array(lines, pa.string())],
        names=["member", "batch", "header", "line"])


def stage_archives(spark: SparkSession, archive_dir: str, first: str, last: str,
                   staging_path: str) -> DataFrame:
    """Unpack the archives whose batch lies in ``[first, last]`` into a staged line table."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.zip")
             .load(archive_dir)
             .withColumn("batch", F.regexp_extract("path", BATCH_IN_NAME, 1))
             .filter((F.col("batch") >= first) & (F.col("batch") <= last)))
    staged = files.select("content", "batch").mapInArrow(_unpack, STAGED)
    # One archive per Arrow batch, so a task holds a single archive in memory. Its members come
    # one after the other; with a file open for each, their lines needn't be gathered and sorted.
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1",
                          "spark.sql.maxConcurrentOutputFileWriters": str(len(MEMBERS))}):
        staged.write.mode("overwrite").partitionBy("member").parquet(staging_path)
    return spark.read.parquet(staging_path)


def typed_table(staged: DataFrame, member: str, schema: T.StructType,
                add_batch: bool) -> DataFrame:
    """The staged lines of one member as a typed table, columns matched by header name."""
    fields = F.map_from_arrays(F.split("header", "\t", -1), F.split("line", "\t", -1))
    cols = []
    for f in schema.fields:
        text = F.nullif(F.element_at(fields, F.lit(f.name)), F.lit(""))
        cols.append(text.cast(f.dataType).alias(f.name))
    if add_batch:
        cols.append(F.col("batch"))
    return staged.filter(F.col("member") == member).select(*cols)


def ingest_archives(spark: SparkSession, archive_dir: str, out_root: str, first: str, last: str,
                    overwrite: bool = False,
                    schemas: Mapping[str, T.StructType] = RAW_TABLES) -> DataFrame:
    """Load the archives of a batch range into four raw tables; count rows per member and batch.

    ``num`` and ``pre`` get the archive's batch as a column; ``sub`` and
    ``tag`` carry their own. Tables are partitioned by batch, so reads of
    some batches prune the rest. Existing tables are only replaced when
    ``overwrite`` is set.
    """
    out = out_root.rstrip("/")
    if not overwrite:
        taken = [n for n in schemas if path_exists(spark, f"{out}/{n}")]
        if taken:
            raise FileExistsError(f"raw tables already exist: {taken}; pass overwrite=True")
    staged = stage_archives(spark, archive_dir, first, last, f"{out}/_staging/{uuid.uuid4().hex}")
    staged = staged.filter(F.col("member").isin([m for m, n in MEMBERS.items() if n in schemas]))
    mode = "overwrite" if overwrite else "errorifexists"
    for member, name in MEMBERS.items():
        if name not in schemas:
            continue
        schema = schemas[name]
        own_batch = "batch" in schema.fieldNames()
        base = schema if own_batch else without(schema, "batch")
        table = typed_table(staged, member, base, add_batch=not own_batch)
        write_batches(table, f"{out}/{name}", mode)
    return staged.groupBy("member", "batch").agg(F.count(F.lit(1)).alias("rows"))


def archive_name(batch: str) -> str:
    """File name of a batch's archive, such as ``2014q2.zip``."""
    if not re.fullmatch(r"\d{4}q[1-4]", batch):
        raise ValueError(f"not a batch label: {batch!r}")
    return f"{batch}.zip"
