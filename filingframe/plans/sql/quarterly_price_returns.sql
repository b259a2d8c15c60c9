-- Quarter-over-quarter return from the last close of consecutive calendar quarters.
WITH p AS (
  SELECT symbol, trade_date, close, year(trade_date) * 4 + quarter(trade_date) - 1 AS qi
  FROM prices WHERE close IS NOT NULL
), l AS (SELECT symbol, qi, max(trade_date) AS d FROM p GROUP BY ALL),
c AS (
  SELECT l.symbol, l.qi, max(p.close) AS close
  FROM l JOIN p ON p.symbol = l.symbol AND p.trade_date = l.d GROUP BY l.symbol, l.qi
)
SELECT a.symbol, last_day(make_date(CAST(a.qi // 4 AS INT), CAST((a.qi % 4) * 3 + 3 AS INT), 1)) AS quarter_end,
       b.close AS prev_close, a.close, a.close / b.close - 1 AS ret
FROM c a JOIN c b ON b.symbol = a.symbol AND b.qi = a.qi - 1
