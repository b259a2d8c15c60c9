-- Latest total assets, liabilities and equity per company and balance-sheet date.
WITH j AS (
  SELECT s.cik, n.tag, n.ddate, n.value, s.period
  FROM num n JOIN sub s ON n.adsh = s.adsh
  WHERE n.qtrs = 0 AND n.coreg IS NULL AND s.form IN ('10-K', '10-Q') AND s.period IS NOT NULL
    AND n.tag IN ('Assets', 'Liabilities', 'StockholdersEquity')
), b AS (
  SELECT *, row_number() OVER (PARTITION BY cik, tag, ddate
                               ORDER BY period DESC, value DESC NULLS LAST) AS rn FROM j
)
SELECT cik, ddate,
       max(value) FILTER (WHERE tag = 'Assets') AS assets,
       max(value) FILTER (WHERE tag = 'Liabilities') AS liabilities,
       max(value) FILTER (WHERE tag = 'StockholdersEquity') AS equity
FROM b WHERE rn = 1 GROUP BY cik, ddate
