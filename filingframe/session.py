"""Where jobs keep the tables they write.

Jobs that save tables, cut lineage or keep streaming checkpoints put them under
the shared folder the cluster names in ``spark.checkpoint.dir``. A local
session without that setting gets a fresh folder of its own; a cluster
session without it is an error, because a machine-local folder would not
survive the loss of an executor.
"""

from __future__ import annotations

import json
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set up first in local mode if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="filingframe-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder every executor can reach")


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A path under the checkpoint folder for the named job's tables."""
    return "/".join([checkpoint_root(spark).rstrip("/"), "filingframe", *parts])


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A path under the work folder that no earlier run has used."""
    return work_dir(spark, *parts, uuid.uuid4().hex)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Session settings that hold for the jobs started inside the block."""
    before = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def state_on_disk(spark: SparkSession) -> AbstractContextManager[None]:
    """Streams started inside the block keep their state on disk, so it may outgrow an executor's memory."""
    store = "spark.sql.streaming.stateStore"
    return settings(spark, {
        f"{store}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        f"{store}.rocksdb.changelogCheckpointing.enabled": "true",
        f"{store}.rocksdb.trackTotalNumberOfRows": "false"})


def stream_token(spark: SparkSession, checkpoint: str, epoch_id: int) -> str:
    """A name for one epoch of one streaming query, the same when a restart replays it.

    The query's id comes from its checkpoint, so a new checkpoint over tables that an
    older query wrote never takes its own epochs for finished ones.
    """
    metadata = spark.read.text(f"{checkpoint.rstrip('/')}/metadata").first()[0]
    return f"{json.loads(metadata)['id']}-{epoch_id}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, asked through the Hadoop file system of the session."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty file, and the folders above it, through the Hadoop file system."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(jpath).close()


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under a folder, through the Hadoop file system."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(jpath))


__all__ = ["checkpoint_root", "settings", "state_on_disk", "stream_token", "work_dir", "fresh_dir", "path_exists", "create_marker", "list_dir"]
