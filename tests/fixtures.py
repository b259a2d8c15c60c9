"""Small literal tables for the worked cases; all companies and values are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

FACTS = ("cik bigint, name string, tag string, ddate int, value decimal(28,4), "
         "period int, footnote string")
QUARTERS = {1: 20180331, 2: 20180630, 3: 20180930, 4: 20181231, 5: 20190331, 6: 20190630}


def dec(v):
    return None if v is None else Decimal(str(v))


def facts(spark, rows, period=20190101):
    """Facts from (cik, t, value, tag) with t a quarter number of QUARTERS."""
    return spark.createDataFrame(
        [(c, "CO", tag, QUARTERS[t], dec(v), period, None) for c, t, v, tag in rows], FACTS)

NUM = ("adsh string, tag string, version string, coreg string, ddate int, qtrs int, uom string, "
       "value decimal(28,4), footnote string")
SUB = ("adsh string, cik bigint, name string, form string, period int, fp string, accepted timestamp_ntz, "
       "batch string")


def numbers(spark, rows):
    """Reported numbers from (filing, tag, ddate, qtrs, value) and optionally unit and co-registrant."""
    full = [(*r, *("USD", None)[len(r) - 5:]) for r in rows]
    return spark.createDataFrame([(a, tag, "us-gaap/2018", coreg, ddate, qtrs, uom, dec(v), None)
                                  for a, tag, ddate, qtrs, v, uom, coreg in full], NUM)


def filings(spark, rows):
    """Filings from (filing, cik, form, period, fp, accepted day of 2019) and optionally a batch."""
    return spark.createDataFrame(
        [(a, cik, "CO", form, period, fp, dt.datetime(2019, 1, 1) + dt.timedelta(days=day), *(batch or ["2019q1"]))
         for a, cik, form, period, fp, day, *batch in rows], SUB)
