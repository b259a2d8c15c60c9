-- Each symbol's last close of every calendar quarter.
WITH p AS (
  SELECT symbol, trade_date, close, last_day(make_date(year(trade_date), quarter(trade_date) * 3, 1)) AS quarter_end
  FROM prices WHERE close IS NOT NULL
), l AS (SELECT symbol, quarter_end, max(trade_date) AS last_trade_date FROM p GROUP BY ALL)
SELECT l.symbol, l.quarter_end, l.last_trade_date, max(p.close) AS close
FROM l JOIN p ON p.symbol = l.symbol AND p.trade_date = l.last_trade_date
GROUP BY l.symbol, l.quarter_end, l.last_trade_date
