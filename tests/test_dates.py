"""Date functions on the worked cases, with ANSI mode on."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from filingframe.functions import (
    batch_label,
    month_end,
    parse_compact_date,
    parse_us_date,
    quarter_end,
    quarter_sequence,
)

D = dt.date


def one(spark, expr):
    return spark.range(1).select(expr.alias("x")).first()["x"]


def test_parse_compact_date(spark):
    assert spark.conf.get("spark.sql.ansi.enabled") == "true"
    assert one(spark, parse_compact_date(F.lit(20190331))) == D(2019, 3, 31)
    for bad in (20190231, 20181300, 0, 2019331, -20190331):
        assert one(spark, parse_compact_date(F.lit(bad))) is None


def test_parse_us_date(spark):
    assert one(spark, parse_us_date(F.lit("3/9/2015"))) == D(2015, 3, 9)
    assert one(spark, parse_us_date(F.lit("03/09/2015"))) == D(2015, 3, 9)
    assert one(spark, parse_us_date(F.lit("n/a"))) is None
    assert one(spark, parse_us_date(F.lit(None).cast("string"))) is None


def test_month_end(spark):
    assert one(spark, month_end(F.lit(D(2010, 2, 21)), -1)) == D(2010, 1, 31)
    assert one(spark, month_end(F.lit(D(2011, 11, 30)), 3)) == D(2012, 2, 29)
    assert one(spark, month_end(F.lit(D(2019, 5, 31)), -3)) == D(2019, 2, 28)


def test_quarter_end(spark):
    assert one(spark, quarter_end(F.lit(D(2019, 1, 31)))) == D(2019, 3, 31)
    assert one(spark, quarter_end(F.lit(D(2018, 12, 31)))) == D(2018, 12, 31)
    assert one(spark, quarter_end(F.lit(D(2018, 9, 29)))) == D(2018, 9, 30)


def test_quarter_sequence(spark):
    seq = one(spark, quarter_sequence(F.lit(D(2011, 9, 30)), F.lit(D(2012, 3, 31))))
    assert seq == [D(2011, 9, 30), D(2011, 12, 31), D(2012, 3, 31)]
    assert one(spark, quarter_sequence(F.lit(D(2012, 9, 30)), F.lit(D(2012, 3, 31)))) == [
        D(2012, 9, 30)]


def test_batch_label(spark):
    assert one(spark, batch_label(parse_compact_date(F.lit(20140512)))) == "2014q2"
