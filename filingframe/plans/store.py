"""A table kept as a sequence of committed versions, for merges that must be exactly-once.

Each merge writes a complete new version to its own folder named by a version
number and the merge's token (a batch label or a streaming epoch). Spark's
committer marks a finished folder with ``_SUCCESS``; readers take the
greatest committed version. A merge whose token is already committed is
skipped, and a merge that stopped half-way left only an uncommitted folder,
which the retry overwrites. No other folder is ever changed, so a stop at
any point loses nothing and doubles nothing.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from filingframe.session import list_dir, path_exists

_VERSION = re.compile(r"^v=(\d{9})_tok=(.+)$")


class VersionedTable:
    """Committed versions of one table under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def versions(self) -> list[tuple[int, str, str]]:
        """Committed versions as (number, token, folder), oldest first."""
        out = []
        for name in list_dir(self.spark, self.root):
            m = _VERSION.match(name)
            if m and path_exists(self.spark, f"{self.root}/{name}/_SUCCESS"):
                out.append((int(m.group(1)), m.group(2), f"{self.root}/{name}"))
        return sorted(out)

    def latest_path(self) -> str | None:
        versions = self.versions()
        return versions[-1][2] if versions else None

    def path_of(self, token: str) -> str:
        """Folder of the version committed for a token."""
        return next(path for _, tok, path in self.versions() if tok == token)

    def has_token(self, token: str) -> bool:
        return any(tok == token for _, tok, _ in self.versions())

    def tokens(self) -> list[str]:
        return [tok for _, tok, _ in self.versions()]

    def read(self, empty_schema=None) -> DataFrame | None:
        path = self.latest_path()
        if path is None:
            if empty_schema is None:
                return None
            return self.spark.createDataFrame([], empty_schema)
        return self.spark.read.parquet(path)

    def commit(self, token: str, build: Callable[[DataFrame | None], DataFrame],
               partition_by: Sequence[str] = ()) -> bool:
        """Write the version ``build(latest)`` for ``token``; False if it was already committed."""
        if not re.fullmatch(r"[A-Za-z0-9._-]+", token):
            raise ValueError(f"token must be a plain file-name word, not {token!r}")
        versions = self.versions()
        if any(tok == token for _, tok, _ in versions):
            return False
        number = versions[-1][0] + 1 if versions else 1
        base = self.spark.read.parquet(versions[-1][2]) if versions else None
        build(base).write.mode("overwrite").partitionBy(*partition_by).parquet(f"{self.root}/v={number:09d}_tok={token}")
        return True
