"""Loaders: text round trips, header checks, archives, the roster file and incremental loads."""

from __future__ import annotations

import datetime as dt
import glob
import io
import os
import zipfile
from collections import Counter
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from filingframe.session import settings
from filingframe.sources import archives, incremental, roster, tsv
from filingframe.sources.tables import write_batches

# Made-up filings for the tests; one name opens a quote it never closes.
SUB_ROWS = [
    ("0000000001-12-000001", 11, '"QUOTED NAME INC', 1000, "US", "NY", "NEW YORK", "1231", "10-Q",
     20120331, 2012, "Q1", 20120510, dt.datetime(2012, 5, 10, 16, 5, 0), "x.xml", 1, "2012q2"),
    ("0000000002-12-000002", 12, "O'BRIEN  ÉTOILE ", None, "US", None, "BOSTON", "0630", "10-K",
     None, 2012, "FY", 20120920, dt.datetime(2012, 9, 20, 8, 0, 0), "y.xml", 1, "2012q3"),
]
NUM_ROWS = [
    ("0000000001-12-000001", "Revenues", "us-gaap/2012", None, 20120331, 1, "USD",
     Decimal("12.5000"), None),
    ("0000000001-12-000001", "Revenues", "us-gaap/2012", None, 20120331, 1, "USD",
     Decimal("12.5000"), None),
    ("0000000002-12-000002", "Assets", "us-gaap/2012", "SUBCO", 20120630, 0, "USD", None, "note"),
]


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def _zip(path, members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, text in members.items():
            zf.writestr(name, text.encode("utf-8"))
    with open(path, "wb") as fh:
        fh.write(buf.getvalue())


def _lines(header, values):
    return "\t".join(header) + "\n" + "".join(
        "\t".join("" if v is None else str(v) for v in row) + "\n" for row in values)


def test_roster_csv_round_trip(spark, scratch):
    # Made-up roster rows with a comma, a quote and a missing end date.
    df = spark.createDataFrame([(1, 'Acme, "The" Co', "3/9/2015", None),
                                (2, '"Open quote', "03/09/2015", "12/31/2099")],
                               "cik bigint, member_name string, start_text string, end_text string")
    roster.write_roster_csv(df, f"{scratch}/csv")
    back = roster.load_roster(spark, f"{scratch}/csv", f"{scratch}/parsed")
    got = {r["cik"]: (r["member_name"], r["start_date"], r["end_date"]) for r in back.collect()}
    assert got == {1: ('Acme, "The" Co', dt.date(2015, 3, 9), None),
                   2: ('"Open quote', dt.date(2015, 3, 9), dt.date(2099, 12, 31))}


def test_tasks_that_sort_batches_read_small_pieces(spark, scratch):
    """Eight files that Spark would read in one task are shared out when rows are sorted for their batch."""
    rows_in = spark.range(0, 80_000, 1, 8).selectExpr("concat('T', id % 7) tag", "id", "'2012q1' batch")
    rows_in.write.parquet(f"{scratch}/in")
    with settings(spark, {"spark.sql.files.openCostInBytes": "16m", "spark.sql.files.minPartitionNum": "1"}):
        write_batches(spark.read.parquet(f"{scratch}/in"), f"{scratch}/out")
    files = glob.glob(f"{scratch}/out/batch=2012q1/*.parquet")
    assert len(files) > 1
    for path in files:
        tags = pq.read_table(path, partitioning=None)["tag"].to_pylist()
        assert tags == sorted(tags)
    assert spark.read.parquet(f"{scratch}/out").count() == 80_000


def test_counting_converted_rows_ships_digests_only(spark, scratch):
    """Made-up lines of 1,000 characters; two are equal, and two differ in which field is missing."""
    spark.createDataFrame([("x" * 1000, None), ("x" * 1000, None), (None, "x" * 1000)], "a string, b string").write.parquet(
        f"{scratch}/rows")
    counted = tsv._counted(spark.read.parquet(f"{scratch}/rows"), "rows")
    assert [tuple(r) for r in counted.collect()] == [("rows", 3, 2)]
    plan = counted._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(digest" in plan and "hashpartitioning(a" not in plan
