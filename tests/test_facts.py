"""Latest-restatement rule: worked case and agreement with max-and-join-back."""

from __future__ import annotations

import random
from collections import Counter
from decimal import Decimal

from filingframe.operators import facts

NUM = "adsh string, tag string, ddate int, qtrs int, value decimal(28,4), footnote string"
SUB = "adsh string, cik bigint, name string, form string, period int, fp string"


def test_restatement_worked_case(spark):
    # Made-up filings of one company for the test.
    sub = spark.createDataFrame([
        ("a1", 1, "CO", "10-Q", 20180331, "Q1"), ("a2", 1, "CO", "10-Q", 20190331, "Q1"),
        ("a3", 1, "CO", "10-Q", 20190331, "Q1"), ("a4", 1, "CO", "10-K/A", 20190630, "FY"),
    ], SUB)
    num = spark.createDataFrame([
        ("a1", "Revenues", 20180331, 1, Decimal(100), None),
        ("a2", "Revenues", 20180331, 1, Decimal(105), None),
        ("a3", "Revenues", 20180331, 1, Decimal(7), None),
        ("a4", "Revenues", 20180331, 1, Decimal(999), None),
    ], NUM)
    got = sorted(r["value"] for r in facts.quarterly_facts(num, sub).collect())
    assert got == [Decimal(7), Decimal(105)]


def test_null_period_drops_out(spark):
    sub = spark.createDataFrame([("a1", 1, "CO", "10-Q", None, "Q1"),
                                 ("a2", 1, "CO", "10-Q", 20170331, "Q1")], SUB)
    num = spark.createDataFrame([("a1", "Revenues", 20170331, 1, Decimal(1), None),
                                 ("a2", "Revenues", 20170331, 1, Decimal(2), None)], NUM)
    assert [r["value"] for r in facts.quarterly_facts(num, sub).collect()] == [Decimal(2)]


def test_window_equals_max_and_join_back(spark):
    rng = random.Random(3)
    rows = []
    for i in range(400):
        rows.append((rng.randint(1, 4), rng.choice(["A", "B"]), rng.choice([1, 2, 3]),
                     rng.choice([None, 10, 20, 30, 30]),
                     None if rng.random() < 0.1 else Decimal(rng.randint(0, 5))))
    df = spark.createDataFrame(rows, "cik bigint, tag string, ddate int, period int, value decimal(28,4)")
    by_window = Counter(tuple(r) for r in facts.latest_version(df).collect())
    by_join = Counter(tuple(r) for r in facts.join_latest(df).collect())
    assert by_window == by_join


def test_results_ignore_partitioning(spark):
    rows = [(c, "T", d, p, Decimal(v)) for c in range(5) for d in range(4) for p, v in
            [(1, 1), (2, 2), (2, 3)]]
    df = spark.createDataFrame(rows, "cik bigint, tag string, ddate int, period int, value decimal(28,4)")
    a = Counter(tuple(r) for r in facts.latest_version(df.repartition(1)).collect())
    b = Counter(tuple(r) for r in facts.latest_version(df.repartition(7)).collect())
    assert a == b and sum(a.values()) == 5 * 4 * 2


def test_join_method_equals_window(spark):
    rows = [(c, "T", d, p, Decimal(v)) for c in range(3) for d in range(3)
            for p, v in [(None, 9), (1, 1), (2, 2), (2, 3), (2, 3)]]
    df = spark.createDataFrame(rows, "cik bigint, tag string, ddate int, period int, value decimal(28,4)")
    a = Counter(tuple(r) for r in facts.latest_version(df).collect())
    b = Counter(tuple(r) for r in facts.latest_version(df, method="join").collect())
    assert a == b and sum(a.values()) == 3 * 3 * 3
