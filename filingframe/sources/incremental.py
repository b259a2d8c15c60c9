"""Append newly landed quarterly batches to the raw tables exactly once.

Each raw table's landings arrive as Parquet folders
``<landing_root>/<table>/landing=<sequence>_<batch>/``. Whoever delivers a landing marks it as
complete once all its tables are there; until then it waits, so no table is loaded in
part. A table without rows needs no folder. The raw tables are partitioned by ``batch``. Loading overwrites exactly the loaded batches' partitions
(dynamic partition overwrite), so a retry after a stop replaces a partial
write instead of adding to it, and batches are recorded in a ledger only
after all their tables are written. A batch already in the ledger is skipped,
so a landing delivered twice adds nothing.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from filingframe.session import create_marker, list_dir, path_exists
from filingframe.sources.tables import write_batches

LANDING = re.compile(r"^landing=(\d+)_(\d{4}q[1-4])$")
COMPLETE = "_complete"
TABLES = ("sub", "num", "pre", "tag")
LEDGER_SCHEMA = T.StructType([
    T.StructField("batch", T.StringType()),
    T.StructField("landing", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])


def mark_complete(spark: SparkSession, landing_root: str, name: str) -> None:
    """Declare the landing ``<sequence>_<batch>`` complete; the last step of a delivery."""
    create_marker(spark, f"{landing_root.rstrip('/')}/{COMPLETE}/landing={name}")


def landings(spark: SparkSession, landing_root: str) -> list[tuple[int, str, str]]:
    """Complete landings as (sequence, batch, folder name), in arrival order."""
    found = []
    for name in list_dir(spark, f"{landing_root.rstrip('/')}/{COMPLETE}"):
        m = LANDING.match(name)
        if m:
            found.append((int(m.group(1)), m.group(2), name))
    return sorted(found)


def loaded_batches(spark: SparkSession, raw_root: str) -> set[str]:
    """Batches recorded as fully loaded."""
    ledger = f"{raw_root.rstrip('/')}/_loaded_batches"
    if not path_exists(spark, ledger):
        return set()
    return {r["batch"] for r in spark.read.parquet(ledger).select("batch").distinct().collect()}


def pending_landings(spark: SparkSession, landing_root: str, raw_root: str) -> list[tuple[str, str]]:
    """(batch, landing) for the first landing of every batch not yet loaded."""
    done = loaded_batches(spark, raw_root)
    pending: dict[str, str] = {}
    for _, batch, name in landings(spark, landing_root):
        if batch not in done and batch not in pending:
            pending[batch] = name
    return sorted(pending.items())


def load_new_batches(spark: SparkSession, landing_root: str, raw_root: str,
                     tables: Sequence[str] = TABLES) -> list[str]:
    """Load every landed batch not yet in the ledger; return the batches loaded now.

    All pending batches of a table are written by one job, each into its own
    ``batch`` partition; partitions of other batches are left untouched.
    """
    root = raw_root.rstrip("/")
    pending = pending_landings(spark, landing_root, root)
    if not pending:
        return []
    land = landing_root.rstrip("/")
    for t in tables:
        paths = [p for _, name in pending if path_exists(spark, p := f"{land}/{t}/{name}")]
        if not paths:
            continue
        df = spark.read.parquet(*paths)
        if "batch" not in df.columns:
            df = df.withColumn("batch", F.regexp_extract(
                F.col("_metadata.file_path"), r"/landing=\d+_(\d{4}q[1-4])/", 1))
        write_batches(df, f"{root}/{t}", "overwrite", partitionOverwriteMode="dynamic")
    now = dt.datetime.now()
    record = spark.createDataFrame([(b, name, now) for b, name in pending], LEDGER_SCHEMA)
    record.coalesce(1).write.mode("append").parquet(f"{root}/_loaded_batches")
    return [b for b, _ in pending]


def batch_counts(spark: SparkSession, raw_root: str,
                 tables: Sequence[str] = TABLES) -> DataFrame:
    """Rows per raw table and batch."""
    root = raw_root.rstrip("/")
    parts = [spark.read.parquet(f"{root}/{t}").groupBy("batch")
             .agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(t).alias("table_name"), "batch", "rows") for t in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
