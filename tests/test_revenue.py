"""Tag priority and gap filling: worked cases, a plain model on random series, and invariants."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from filingframe.functions.dates import quarter_from_index
from filingframe.operators import revenue
from filingframe.operators.facts import first_per_key
from tests.fixtures import dec, facts

PLAIN = [(1, 1, 10, "Revenues"), (1, 2, 20, "Revenues"), (1, 3, 30, "Revenues"),
         (1, 5, 50, "Revenues")]
CASES = {
    "plain": (PLAIN, [(1, 4, 100, "Revenues")], [40], [40]),
    "trailing gap": (PLAIN[:3], [(1, 4, 100, "Revenues")], [], []),
    "two annual tags": (PLAIN, [(1, 4, 100, "Revenues"), (1, 4, 90, "SalesRevenueNet")],
                        [30, 40], [40]),
    "chained": (PLAIN[:3] + [(1, 6, 60, "Revenues")],
                [(1, 4, 100, "Revenues"), (1, 5, 140, "Revenues")], [40, 50], [40, 50]),
    "three rows two quarters": ([(1, 1, 10, "Revenues"), (1, 1, 5, "Revenues"),
                                 (1, 3, 30, "Revenues"), (1, 5, 50, "Revenues")],
                                [(1, 4, 100, "Revenues")], [55], []),
    "four rows": ([(1, 1, 10, "Revenues"), (1, 1, 5, "Revenues")] + PLAIN[1:],
                  [(1, 4, 100, "Revenues")], [], [40]),
    "null input": ([(1, 1, 10, "Revenues"), (1, 2, None, "Revenues"), (1, 3, 30, "Revenues"),
                    (1, 5, 50, "Revenues")], [(1, 4, 100, "Revenues")], [None], [None]),
    "negative": (PLAIN, [(1, 4, 50, "Revenues")], [-10], [-10]),
    "no revenue tag": ([(1, 1, 10, "Assets"), (1, 5, 50, "Assets")],
                       [(1, 4, 100, "Revenues")], [], []),
}


def derived_values(spark, quarterly, annual, mode):
    s = revenue.revenue_series(facts(spark, quarterly), facts(spark, annual), mode)
    vals = [r["value"] for r in s.filter("is_derived").collect()]
    return sorted(vals, key=lambda v: (v is not None, v))


@pytest.mark.parametrize("case", sorted(CASES))
@pytest.mark.parametrize("mode", ["study", "clean"])
def test_gap_filling_cases(spark, case, mode):
    quarterly, annual, ref, clean = CASES[case]
    want = ref if mode == "study" else clean
    want = sorted((dec(v) for v in want), key=lambda v: (v is not None, v))
    assert derived_values(spark, quarterly, annual, mode) == want


def test_tag_priority_cases(spark):
    rows = [(1, 1, 10, "Revenues"), (1, 1, 11, "SalesRevenueNet"),
            (1, 2, 20, "SalesRevenueNet"), (1, 2, 99, "Assets"),
            (1, 3, None, "Revenues"), (1, 3, 30, "SalesRevenueNet"),
            (1, 4, 10, "Revenues"), (1, 4, 5, "Revenues")]
    df = facts(spark, rows)
    ref = Counter((r["ddate"], r["value"]) for r in
                  revenue.preferred_revenue_rows(df, "study").collect())
    assert ref == Counter({(20180331, dec(10)): 1, (20180630, dec(20)): 1,
                           (20180930, None): 1, (20181231, dec(10)): 1, (20181231, dec(5)): 1})
    clean = {r["ddate"]: r["value"] for r in revenue.preferred_revenue_rows(df, "clean").collect()}
    assert clean == {20180331: dec(10), 20180630: dec(20), 20180930: None, 20181231: dec(10)}


def model(reported, annual, mode):
    """Gap filling walked quarter by quarter in plain Python."""
    cells = defaultdict(list)
    for q, v in reported:
        cells[q].append(v)
    if not cells:
        return []
    present = set(cells)
    out = []
    for q in range(min(present), max(present) + 1):
        if q in present:
            continue
        prev = [cells[q - 3], cells[q - 2], cells[q - 1]]
        ok = (sum(len(p) for p in prev) == 3) if mode == "study" else all(prev)
        if not ok or not annual.get(q):
            continue
        vals = [v for p in prev for v in p]
        total = None if any(v is None for v in vals) else sum(vals, Decimal(0))
        for _, tag, period, val in sorted(annual[q], key=lambda a: a[0]):
            d = None if val is None or total is None else val - total
            out.append((q, tag, period, d))
            cells[q].append(d)
    return out


def test_derivation_matches_model_on_random_series(spark):
    rng = random.Random(11)
    tags = revenue.REVENUE_TAGS
    rep_rows, ann_rows, expect = [], [], {"study": Counter(), "clean": Counter()}
    base = 2015 * 4
    for cik in range(1, 60):
        qs = sorted(rng.sample(range(base, base + 16), rng.randint(1, 12)))
        reported = []
        for q in qs:
            for _ in range(rng.choice([1, 1, 1, 2])):
                v = None if rng.random() < 0.05 else Decimal(rng.randint(-5, 50))
                reported.append((q, v))
        annual = defaultdict(list)
        for q in range(base, base + 16):
            if rng.random() < 0.5:
                for p in rng.sample(range(1, 4), rng.randint(1, 2)):
                    v = None if rng.random() < 0.05 else Decimal(rng.randint(50, 200))
                    annual[q].append((p, tags[p - 1], 20200000 + p, v))
        for mode in ("study", "clean"):
            if mode == "clean":
                seen, rep = set(), []
                for q, v in reported:
                    if q not in seen:
                        seen.add(q)
                        rep.append((q, v))
                ann = {q: sorted(a, key=lambda x: x[0])[:1] for q, a in annual.items()}
            else:
                rep, ann = reported, annual
            for q, tag, period, d in model(rep, ann, mode):
                expect[mode][(cik, q, tag, period, d)] += 1
        for q, v in reported:
            rep_rows.append((cik, q, "Revenues", 20200000, v))
        for q, a in annual.items():
            for p, tag, period, v in a:
                ann_rows.append((cik, q, p, tag, period, v))
    schema = "cik bigint, qi int, tag string, period int, value decimal(28,4)"
    rep_df = (spark.createDataFrame(rep_rows, schema)
              .withColumn("quarter_end", quarter_from_index("qi"))
              .withColumn("ddate", F.lit(0)))
    ann_df = (spark.createDataFrame(ann_rows, "cik bigint, qi int, priority int, tag string, "
                                    "period int, value decimal(28,4)")
              .withColumn("quarter_end", quarter_from_index("qi")))
    for mode in ("study", "clean"):
        rep_in, ann_in = rep_df, ann_df
        if mode == "clean":
            # keep the first row per quarter, as the model does
            firsts = {}
            for r in rep_rows:
                firsts.setdefault((r[0], r[1]), r)
            rep_in = (spark.createDataFrame(list(firsts.values()), schema)
                      .withColumn("quarter_end", quarter_from_index("qi"))
                      .withColumn("ddate", F.lit(0)))
            ann_in = first_per_key(ann_df, ("cik", "quarter_end"), [F.col("priority")])
        got = Counter()
        for r in revenue.derive_quarters(rep_in, ann_in, mode).collect():
            q = (r["quarter_end"].year * 4 + (r["quarter_end"].month - 1) // 3)
            got[(r["cik"], q, r["tag"], r["period"], r["value"])] += 1
        assert got == expect[mode], mode


def test_clean_derived_quarter_completes_annual(spark):
    quarterly = PLAIN
    annual = [(1, 4, 100, "Revenues")]
    s = revenue.revenue_series(facts(spark, quarterly), facts(spark, annual), "clean")
    total = sum(r["value"] for r in s.filter(F.col("quarter_end") <= dt.date(2018, 12, 31)).collect())
    assert total == Decimal(100)


def test_many_rows_of_one_quarter_become_one_cell(spark):
    ties = [(1, 2, 1, "Revenues")] * 3000
    reported = revenue.preferred_revenue_rows(facts(spark, PLAIN + ties), "study")
    annual = revenue.annual_revenue_rows(facts(spark, [(1, 4, 100, "Revenues")]), "study")
    company = revenue.company_quarters(reported, annual).select(
        F.size("cells").alias("cells"), F.size("anns").alias("anns")).collect()
    assert [tuple(r) for r in company] == [(4, 1)]
    series = revenue.revenue_series(facts(spark, PLAIN + ties), facts(spark, [(1, 4, 100, "Revenues")]), "study")
    assert series.count() == len(PLAIN) + len(ties)
    # Over three rows come before the gap, which only the clean series fills.
    assert derived_values(spark, PLAIN + ties, [(1, 4, 100, "Revenues")], "study") == []
