-- Greatest filing period and row count per company, concept and date.
SELECT s.cik, n.tag, n.ddate, max(s.period) AS max_period, count(*) AS n_rows
FROM num n JOIN sub s ON n.adsh = s.adsh
WHERE n.qtrs = 1 AND s.form IN ('10-K', '10-Q')
GROUP BY s.cik, n.tag, n.ddate
