"""Revenue in the wrong unit, on made-up series with planted errors."""

from __future__ import annotations

import datetime as dt

from filingframe.functions.dates import quarter_from_index
from filingframe.operators import scale_errors
from tests.fixtures import dec

ROWS = "cik bigint, qi int, qtrs int, value decimal(28,4)"


def judged(spark, rows):
    """Rows as (company, quarter number, length, value); quarter 8000 is the first of 2000."""
    table = spark.createDataFrame([(c, 8000 + q, n, dec(v)) for c, q, n, v in rows], ROWS).selectExpr(
        "*", "'Revenues' as tag", "20180101 as period", "1 as priority").withColumn("quarter_end", quarter_from_index("qi"))
    return scale_errors.with_powers(table)


def errors(spark, rows):
    return {(r.cik, (r.quarter_end.year - 2000) * 4 + r.quarter_end.month // 3 - 1, r.qtrs): (r.power, str(r.corrected))
            for r in scale_errors.scale_errors(judged(spark, rows)).collect()}


def test_values_off_by_a_power_of_ten_are_found(spark):
    """Growth of a tenth a quarter is no error, nor is a jump of four times."""
    growth = [round(1000 * 1.1 ** q) for q in range(12)]
    rows = [(1, q, 1, v / 1000 if q == 5 else v) for q, v in enumerate(growth)] + [(1, 7, 4, 4 * growth[7] * 1000)]
    rows += [(2, q, 1, 100 if q < 4 else 400) for q in range(8)] + [(3, 1, 1, 5), (4, 1, 1, 5), (4, 2, 1, -5), (4, 3, 1, None)]
    expected = {(1, 5, 1): (-3, f"{growth[5]}.0000"), (1, 7, 4): (3, f"{4 * growth[7]}.0000")}
    assert errors(spark, rows) == expected
    assert set(errors(spark, [(c, q, n, None if v is None else v * 10) for c, q, n, v in rows])) == set(expected)


def test_both_sides_must_agree(spark):
    """From quarter 6 on the company is a thousand times larger, for good."""
    assert errors(spark, [(1, q, 1, 7 if q < 6 else 7000) for q in range(12)]) == {}
    assert errors(spark, [(1, 0, 1, 7), (1, 1, 1, 7), (1, 2, 1, 7), (1, 3, 1, 14000)]) == {(1, 3, 1): (3, "14.0000")}
    assert errors(spark, [(1, 0, 1, 7), (1, 1, 1, 7), (1, 2, 1, 7), (1, 3, 1, 14001)]) == {}


def test_of_two_middle_rates_the_greater_counts(spark):
    assert errors(spark, [(1, 0, 1, 10), (1, 1, 1, 41), (1, 2, 1, 205)]) == {(1, 2, 1): (1, "20.5000")}
    assert errors(spark, [(1, 0, 1, 10), (1, 9, 1, 100)]) == {}


def test_corrections_round_half_up(spark):
    assert errors(spark, [(1, 0, 1, "1"), (1, 1, 1, "1"), (1, 2, 1, "1000.0005")])[1, 2, 1] == (3, "1.0000")
    assert errors(spark, [(1, 0, 1, "1"), (1, 1, 1, "1"), (1, 2, 1, "10.0005")])[1, 2, 1] == (1, "1.0001")


def test_derived_quarters_follow_corrected_values(spark):
    """The fourth quarter is the year's 46 less 10, 11 and 12, though the year was filed as 46,000."""
    rows = [(1, 0, 1, 10), (1, 1, 1, 11), (1, 2, 1, 12), (1, 3, 4, 46000), (1, 4, 1, 14)]
    series = scale_errors.corrected_series(judged(spark, rows)).collect()
    assert {r.quarter_end: (r.value, r.is_derived) for r in series}[dt.date(2000, 12, 31)] == (dec(13), True)
