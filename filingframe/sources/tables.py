"""Readers and writers for the saved Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from filingframe.session import settings

SORTED_PIECE = "32m"
TABLE_NAMES = ("sub", "num", "pre", "tag", "roster", "prices")


def table_path(tables_dir: str, name: str) -> str:
    """Path of a saved table in a folder of ``<name>.parquet`` tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """A saved Parquet table; filters and projections reach the scan."""
    return spark.read.parquet(path)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of a folder of saved tables, by name."""
    return scan_parquet(spark, table_path(tables_dir, name))


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, d).num``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_NAMES:
            return read_table(self.spark, self.tables_dir, name)
        raise AttributeError(name)


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists",
                  partition_by: list[str] | None = None) -> None:
    """Save a table. The default mode refuses to replace an existing table."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_batches(df: DataFrame, path: str, mode: str = "errorifexists", **options: str) -> None:
    """Save a table with a folder per delivery batch, ordered by concept within each.

    The order lets concept filters skip most row groups. Each task sorts what it reads, so
    tasks read small pieces: repetitive filings take some forty times their file size in memory.
    """
    order = [c for c in ("batch", "tag") if c in df.columns]
    with settings(df.sparkSession, {"spark.sql.files.maxPartitionBytes": SORTED_PIECE}):
        (df.sortWithinPartitions(*order).write.mode(mode).options(**options)
         .partitionBy("batch").parquet(path))


def save_and_reload(df: DataFrame, path: str, mode: str = "overwrite",
                    partition_by: list[str] | None = None) -> DataFrame:
    """Write a table and continue from the written copy, cutting the lineage."""
    write_parquet(df, path, mode, partition_by)
    return df.sparkSession.read.parquet(path)
