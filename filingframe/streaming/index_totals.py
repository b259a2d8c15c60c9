"""Index revenue totals kept current while reported numbers stream in.

Only index companies can change the totals, so each micro-batch is first
semi-joined to the roster's companies. The survivors are merged into two
stored tables of current facts (one-quarter and full-year) for those
companies, and the clean series and quarterly totals are recomputed from
them. That recomputation is bounded by the index members' history, not by
the stream, and it lets a late number change earlier quarters, including
derived ones. Each epoch commits a new version of the totals.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from filingframe.operators import facts, membership, revenue
from filingframe.plans.store import VersionedTable
from filingframe.plans.upsert import CurrentFactsStore
from filingframe.session import stream_token
from filingframe.streaming.current_facts import stream_numbers


def start_index_totals(spark: SparkSession, landing: str, sub: DataFrame, roster: DataFrame,
                       state_root: str, checkpoint: str,
                       start: dt.date = membership.ANALYSIS_START,
                       end: dt.date = membership.ANALYSIS_END,
                       files_per_trigger: int = 1, available_now: bool = True):
    """Start the stream; totals land as committed versions under ``state_root/totals``."""
    root = state_root.rstrip("/")
    quarterly = CurrentFactsStore(spark, f"{root}/quarterly")
    annual = CurrentFactsStore(spark, f"{root}/annual")
    totals = VersionedTable(spark, f"{root}/totals")
    members = roster.select("cik").distinct()
    joined = facts.join_filings(stream_numbers(spark, landing, files_per_trigger), sub) \
        .join(members, "cik", "left_semi")

    def merge(batch: DataFrame, epoch_id: int) -> None:
        token = stream_token(spark, checkpoint, epoch_id)
        if totals.has_token(token):
            return
        quarterly.merge(facts.filter_quarterly(batch), token)
        annual.merge(facts.filter_annual(batch), token)
        series = revenue.revenue_series(quarterly.read(), annual.read(), "clean")
        totals.commit(token, lambda _: membership.index_total(series, roster, spark, "clean",
                                                               start, end))

    writer = joined.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_totals(spark: SparkSession, state_root: str) -> DataFrame:
    return VersionedTable(spark, f"{state_root.rstrip('/')}/totals").read()
