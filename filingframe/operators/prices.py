"""Price series to set beside the quarterly results."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filingframe.functions.dates import quarter_end, quarter_index


def slice_dates(df: DataFrame, column: str, start: dt.date | None = None,
                end: dt.date | None = None) -> DataFrame:
    """Rows with the date column in an inclusive range; either end may be open."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(column) >= F.lit(start))
    if end is not None:
        cond = cond & (F.col(column) <= F.lit(end))
    return df.filter(cond)


def close_series(prices: DataFrame, symbols: Sequence[str] | None = None,
                 start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Daily closes of the symbols in an inclusive date range; either end may be open."""
    rows = prices if symbols is None else prices.filter(F.col("symbol").isin(list(symbols)))
    return slice_dates(rows, "trade_date", start, end).select("symbol", "trade_date", "close")


def quarter_end_closes(prices: DataFrame) -> DataFrame:
    """Each symbol's last close of every calendar quarter.

    One aggregate per (symbol, quarter): the greatest (trade_date, close) pair,
    so a corrected day delivered twice yields its greatest close.
    """
    last = F.max(F.struct("trade_date", "close"))
    return (prices.filter(F.col("close").isNotNull())
            .groupBy("symbol", quarter_end("trade_date").alias("quarter_end"))
            .agg(last.alias("_last"))
            .select("symbol", "quarter_end", F.col("_last.trade_date").alias("last_trade_date"),
                    F.col("_last.close").alias("close")))


def quarterly_price_returns(prices: DataFrame) -> DataFrame:
    """Return from the previous calendar quarter's last close, where that quarter has one."""
    closes = quarter_end_closes(prices).withColumn("qi", quarter_index("quarter_end"))
    w = Window.partitionBy("symbol").orderBy("qi").rangeBetween(-1, -1)
    prev = closes.withColumn("prev_close", F.max("close").over(w)) \
                 .withColumn("_has_prev", F.count(F.lit(1)).over(w))
    return (prev.filter(F.col("_has_prev") > 0)
            .select("symbol", "quarter_end", "prev_close", "close",
                    (F.col("close") / F.col("prev_close") - 1).cast("double").alias("ret")))


def revenue_beside_level(totals: DataFrame, prices: DataFrame, symbol: str) -> DataFrame:
    """Index revenue totals per quarter end beside an index level's quarter-end close.

    Quarter-over-quarter changes of the known revenue total and of the level
    come from joining each quarter to the one before it by quarter index.
    """
    closes = (quarter_end_closes(prices.filter(F.col("symbol") == symbol))
              .select("quarter_end", F.col("close").alias("level_close")))
    cur = (totals.join(closes, "quarter_end", "left")
           .withColumn("qi", quarter_index("quarter_end")))
    prev = cur.select((F.col("qi") + 1).alias("qi"), F.col("total_known").alias("_prev_known"),
                      F.col("level_close").alias("_prev_close"))
    known = F.col("total_known").cast("double")
    prev_known = F.col("_prev_known").cast("double")
    return (cur.join(prev, "qi", "left")
            .select("quarter_end", "total", "total_known", "level_close",
                    F.when(prev_known != 0, known / prev_known - 1).alias("revenue_change"),
                    (F.col("level_close") / F.col("_prev_close") - 1).alias("level_return")))
