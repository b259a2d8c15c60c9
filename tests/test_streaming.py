"""Streaming jobs: final results equal the batch rules, and restarts neither lose nor repeat."""

from __future__ import annotations

import datetime as dt
import os
import shutil
from collections import Counter

from pyspark.sql import functions as F

from filingframe.operators import facts, membership, revenue
from filingframe.plans.upsert import CurrentFactsStore
from filingframe.sources.tables import Tables
from filingframe.streaming import  filing_counts, index_totals
from filingframe.streaming import overdue
from tests import fixtures
from tests.conftest import data_root


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def tables(spark, name="odd"):
    return Tables(spark, os.path.join(data_root(), name))


def land(df, folder, pieces):
    """Write ``pieces`` files of the table, one after another."""
    tagged = df.withColumn("_p", F.abs(F.xxhash64(*df.columns)) % pieces)
    for p in range(pieces):
        tagged.filter(F.col("_p") == p).drop("_p").coalesce(1).write.mode("append").parquet(folder)


def test_replayed_token_changes_nothing(spark, scratch):
    t = tables(spark, "sf0.001")
    store = CurrentFactsStore(spark, f"{scratch}/store")
    cands = facts.quarterly_candidates(t.num, t.sub)
    assert store.merge(cands, "epoch-0")
    assert not store.merge(cands, "epoch-0")
    assert rows(store.read()) == rows(facts.quarterly_facts(t.num, t.sub))


def test_merging_a_batch_does_not_copy_the_stored_table(spark, scratch):
    """Eight batches of five made-up facts; copying the table each time would write 180 rows."""
    batches = [fixtures.facts(spark, [(10 * b + c, 1, b, "Revenues") for c in range(5)]).coalesce(1) for b in range(8)]
    store = CurrentFactsStore(spark, f"{scratch}/store")
    for b, batch in enumerate(batches):
        assert store.merge(batch, f"batch-{b}")
    assert store.read().count() == 40
    assert store.merged_tokens() == [f"batch-{b}" for b in range(8)]
    written = spark.read.option("recursiveFileLookup", True).parquet(f"{scratch}/store").count()
    assert 40 <= written <= 3 * 40


def test_stream_filing_counts_with_restart(spark, scratch):
    t = tables(spark)
    early = F.col("filed") < 20150101
    land(t.sub.filter(early), f"{scratch}/in", 2)
    q = filing_counts.start_filing_counts(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck")
    q.awaitTermination()
    land(t.sub.filter(~early), f"{scratch}/in", 2)
    q = filing_counts.start_filing_counts(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck")
    q.awaitTermination()
    want = t.sub.groupBy("batch", "form").agg(F.count(F.lit(1)).alias("filings"),
                                              F.countDistinct("cik").alias("companies"))
    assert rows(filing_counts.read_counts(spark, f"{scratch}/out")) == rows(want)


def test_filing_counts_survive_a_stop_before_the_epoch_is_marked_done(spark, scratch):
    t = tables(spark)
    early = F.col("filed") < 20150101
    for part in (early, ~early):
        land(t.sub.filter(part), f"{scratch}/in", 1)
        filing_counts.start_filing_counts(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck").awaitTermination()
        # A copy of the checkpoint as a stop leaves it: result saved, last commit and state missing.
        last = max(os.listdir(f"{scratch}/ck/commits"), key=lambda n: int(n) if n.isdigit() else -1)
        shutil.copytree(f"{scratch}/ck", f"{scratch}/stopped", dirs_exist_ok=True, ignore=lambda d, names: [
            n for n in names if (d.endswith("commits") and last in n) or n.startswith(f"{int(last) + 1}.")])
        filing_counts.start_filing_counts(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/stopped").awaitTermination()
    want = t.sub.groupBy("batch", "form").agg(F.count(F.lit(1)).alias("filings"),
                                              F.countDistinct("cik").alias("companies"))
    assert rows(filing_counts.read_counts(spark, f"{scratch}/out")) == rows(want)


def test_stream_index_totals_equal_batch_after_restart(spark, scratch):
    t = tables(spark, "sf0.001")
    late = F.col("ddate") >= 20160101
    for part in (~late, late):
        land(t.num.filter(part), f"{scratch}/in", 2)
        q = index_totals.start_index_totals(spark, f"{scratch}/in", t.sub, t.roster,
                                            f"{scratch}/state", f"{scratch}/ck")
        q.awaitTermination()
    series = revenue.revenue_series(facts.quarterly_facts(t.num, t.sub),
                                    facts.annual_facts(t.num, t.sub), "clean")
    want = membership.index_total(series, t.roster, spark, "clean")
    assert rows(index_totals.read_totals(spark, f"{scratch}/state")) == rows(want)


NUM = "adsh string, tag string, version string, coreg string, ddate int, qtrs int, uom string, " \
      "value decimal(28,4), footnote string"
SUB = "adsh string, cik bigint, form string, period int, accepted timestamp_ntz"


def test_overdue_reports_are_alerted_once_across_restarts(spark, scratch):
    """Company 1 falls silent, 2 reports in time on the last day, 3 a day late; 9 only shows that time passes."""
    day = lambda text: dt.datetime.fromisoformat(text)
    landings = [
        [("a", 1, "CO", "10-Q", 20180331, "Q1", day("2018-05-01"), "2018q2"), ("b", 2, "CO", "10-Q", 20180331, "Q1", day("2018-05-02"), "2018q2"),
         ("c", 3, "CO", "10-Q", 20180331, "Q1", day("2018-05-03"), "2018q2"), ("c2", 3, "CO", "10-Q", 20180331, "Q1", day("2018-05-03"), "2018q2")],
        [("d", 2, "CO", "10-Q", 20180630, "Q2", day("2018-10-28T23:59:59"), "2018q4"), ("e", 3, "CO", "10-Q", 20180630, "Q2", day("2018-10-29"), "2018q4"),
         ("f", 9, "CO", "8-K", None, None, day("2018-10-30"), "2018q4")],
        [("g", 9, "CO", "8-K", None, None, day("2019-01-28T23:00:00"), "2019q1")],
        [("h", 9, "CO", "8-K", None, None, day("2019-01-29T01:00:00"), "2019q1")]]
    seen = []
    for rows_now in landings:
        spark.createDataFrame(rows_now, fixtures.SUB).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        overdue.start_overdue_alerts(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck").awaitTermination()
        seen.append({(r.cik, str(r.quarter_end), str(r.due_date)): n for r, n in
                     Counter(spark.read.parquet(f"{scratch}/out").collect()).items()})
    second = {(c, "2018-06-30", "2018-10-28"): 1 for c in (1, 3)}
    third = {(c, "2018-09-30", "2019-01-28"): 1 for c in (2, 3)}
    assert seen == [{}, second, second, second | third]
