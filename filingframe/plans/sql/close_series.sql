-- Daily closes of all symbols from 2011-09-30 to 2019-06-30 inclusive.
SELECT symbol, trade_date, close FROM prices
WHERE trade_date BETWEEN DATE '2011-09-30' AND DATE '2019-06-30'
