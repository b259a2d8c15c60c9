"""Alerts for companies whose next report is overdue, raised while filing headers stream in.

Silence is noticed by an event-time timer: once the filings of all companies have moved past
a due day, the timer of a company that filed nothing fires, so no further filing of its own is
needed. Spark checkpoints the state and the timers with the stream, and the file sink
commits each micro-batch once, so a restart neither loses nor repeats an alert.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from filingframe.functions.dates import parse_compact_date, quarter_end, quarter_index
from filingframe.operators.facts import ANNUAL_AND_QUARTERLY
from filingframe.schemas import SUB

DAYS = 120
ALERT = "cik long, quarter_end date, due_date date"


def last_day(quarter: int) -> dt.date:
    """The last day of a quarter given as year * 4 + quarter - 1."""
    return dt.date((quarter + 1) // 4, (quarter + 1) % 4 * 3 + 1, 1) - dt.timedelta(days=1)


def _instant(accepted: str) -> Column:
    """Acceptance as an instant that doesn't depend on the session's time zone."""
    day = F.unix_date(F.to_date(accepted))
    return F.timestamp_seconds(day * 86_400 + F.hour(accepted) * 3_600 + F.minute(accepted) * 60 + F.second(accepted))


def overdue_reports(filings: DataFrame, days: int = DAYS, delay: str = "0 seconds") -> DataFrame:
    """An alert per company and quarter without a report by its due day, from a stream of filings.

    A report for one quarter makes the next one due ``days`` after that quarter's end. A report
    accepted on the due day is in time. A later one doesn't withdraw the alert but makes the
    quarter after it due; a company that falls silent gets one alert. Several reports for a
    quarter count as one. ``delay`` covers how far filings arrive out of order from one
    micro-batch to the next; within a micro-batch any order will do.

    A company's state holds quarters only: those reported in time, those due and those alerted.
    """
    def due(quarter: int) -> dt.date:
        return last_day(quarter) + dt.timedelta(days=days)

    def overdue_from(quarter: int) -> int:
        return ((due(quarter) - dt.date(1970, 1, 1)).days + 1) * 86_400_000

    def step(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        timely, owed, alerted = map(set, json.loads(state.get[0])) if state.exists else (set(), set(), set())
        for rows in batches:
            for quarter, day in zip(rows["quarter"].tolist(), rows["day"].tolist(), strict=True):
                if day <= due(quarter):
                    timely.add(quarter)
                owed.add(quarter + 1)
        owed -= timely | alerted
        clock = state.getCurrentWatermarkMs()
        late = sorted(q for q in owed if overdue_from(q) <= clock)
        owed.difference_update(late)
        state.update((json.dumps([sorted(timely), sorted(owed), sorted(alerted.union(late))]),))
        if owed:
            state.setTimeoutTimestamp(max(min(map(overdue_from, owed)) - 1, clock + 1))
        if late:
            yield pd.DataFrame([(key[0], last_day(q), due(q)) for q in late], columns=["cik", "quarter_end", "due_date"])

    period = parse_compact_date("period")
    regular = F.col("form").isin(*ANNUAL_AND_QUARTERLY) & period.isNotNull()
    # The clock follows filings of every form, as all of them show that time has passed. The filter
    # names the clock's column so that Spark doesn't move it in front of the watermark.
    rows = (filings.withColumn("at", _instant("accepted")).withWatermark("at", delay)
            .filter(F.when(regular, F.col("at")).isNotNull())
            .select("cik", quarter_index(quarter_end(period)).alias("quarter"), F.to_date("accepted").alias("day"), "at"))
    return rows.groupBy("cik").applyInPandasWithState(
        step, ALERT, "quarters string", "append", GroupStateTimeout.EventTimeTimeout)


def start_overdue_alerts(spark: SparkSession, landing: str, out_path: str, checkpoint: str, days: int = DAYS,
                         delay: str = "0 seconds", files_per_trigger: int = 1, available_now: bool = True):
    """Start the alerting stream over filing headers landing in a folder, into a Parquet table."""
    filings = spark.readStream.schema(SUB).option("maxFilesPerTrigger", files_per_trigger).parquet(landing)
    writer = (overdue_reports(filings, days, delay).writeStream.outputMode("append").format("parquet")
              .option("path", out_path).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
