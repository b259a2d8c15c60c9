"""Result tables that later sessions open by name.

They lie in the session's warehouse folder, which all sessions of a cluster share.
Every save adds a committed version, so results read earlier stay readable.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from filingframe.plans.store import VersionedTable


def named_table(spark: SparkSession, name: str, root: str | None = None) -> VersionedTable:
    """The saved table of that name, under `root` or the warehouse folder."""
    folder = root or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/filingframe"
    return VersionedTable(spark, f"{folder.rstrip('/')}/{name}")


def save_table(df: DataFrame, name: str, root: str | None = None, partition_by: Sequence[str] = ()) -> DataFrame:
    """Save a new version of the named table and return it as saved."""
    table = named_table(df.sparkSession, name, root)
    token = uuid.uuid4().hex
    table.commit(token, lambda _: df, partition_by)
    return df.sparkSession.read.parquet(table.path_of(token))


def open_table(spark: SparkSession, name: str, root: str | None = None) -> DataFrame:
    """The latest version of a named table; an error if it was never saved."""
    found = named_table(spark, name, root).read()
    if found is None:
        raise LookupError(f"no saved table {name!r}; run the job that saves it first")
    return found
