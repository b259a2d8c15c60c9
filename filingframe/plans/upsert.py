"""Keep a stored current-facts table equal to a full recomputation, batch by batch.

The latest rule composes: the rows at the greatest period of
``current ∪ new`` are the rows at the greatest period of ``all rows so far``.
So each arriving batch is reduced to its own latest rows and committed as one
change, without touching the stored rows. Reading ranks the stored rows
together with the changes since: a lower period changes nothing, an equal one
joins the group's rows, a higher one replaces them. Once the changes hold as
many rows as the stored table, they are merged into a new version of it, so
all merges together write a few times the rows that arrived, however many
batches they came in.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from filingframe.operators import facts
from filingframe.plans.store import VersionedTable

CURRENT_SCHEMA = T.StructType([
    T.StructField("cik", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("tag", T.StringType()),
    T.StructField("ddate", T.IntegerType()),
    T.StructField("value", T.DecimalType(28, 4)),
    T.StructField("period", T.IntegerType()),
    T.StructField("footnote", T.StringType()),
])
COLUMNS: Sequence[str] = tuple(f.name for f in CURRENT_SCHEMA.fields)


class CurrentFactsStore:
    """A stored current-facts table under ``root``, merged one token at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.table = VersionedTable(spark, root)
        self.changes = VersionedTable(spark, f"{root.rstrip('/')}/changes")
        self.spark = spark

    def merge(self, candidates: DataFrame, token: str) -> bool:
        """Merge candidate rows (already filtered to the latest rule's inputs) once per token."""
        if self.table.has_token(token):
            return False
        new = facts.latest_version(candidates.select(*COLUMNS)).select(*COLUMNS)
        if not self.changes.commit(token, lambda _: new):
            return False
        stored, since = self._parts()
        if self._rows(since) >= self._rows(stored):
            self.table.commit(token, lambda _: self.read())
        return True

    def merge_filings(self, num: DataFrame, sub: DataFrame, token: str,
                      forms: Sequence[str] = facts.ANNUAL_AND_QUARTERLY) -> bool:
        """Merge the one-quarter numbers of a delivery of filings."""
        return self.merge(facts.quarterly_candidates(num, sub, forms), token)

    def read(self) -> DataFrame:
        """The current facts over everything merged so far."""
        stored, since = self._parts()
        if not stored + since:
            return self.spark.createDataFrame([], CURRENT_SCHEMA)
        rows = self.spark.read.schema(CURRENT_SCHEMA).parquet(*stored, *since)
        return facts.latest_version(rows).select(*COLUMNS) if since else rows

    def merged_tokens(self) -> list[str]:
        changes = self.changes.tokens()
        return [tok for tok in self.table.tokens() if tok not in changes] + changes

    def _parts(self) -> tuple[list[str], list[str]]:
        """Folders of the stored table, if any, and of the changes it doesn't hold yet."""
        merged, changes = self.table.versions(), self.changes.versions()
        tokens = [tok for _, tok, _ in changes]
        held = tokens.index(merged[-1][1]) + 1 if merged and merged[-1][1] in tokens else 0
        return [path for *_, path in merged[-1:]], [path for *_, path in changes[held:]]

    def _rows(self, paths: list[str]) -> int:
        return self.spark.read.schema(CURRENT_SCHEMA).parquet(*paths).count() if paths else 0
