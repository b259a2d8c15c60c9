-- Keys whose latest period still holds two or more rows.
WITH j AS (
  SELECT s.cik, n.tag, n.ddate, n.value, s.period, n.adsh
  FROM num n JOIN sub s ON n.adsh = s.adsh
  WHERE n.qtrs = 1 AND s.form IN ('10-K', '10-Q') AND s.period IS NOT NULL
), l AS (
  SELECT * FROM j WHERE period = (SELECT max(period) FROM j j2
    WHERE j2.cik = j.cik AND j2.tag = j.tag AND j2.ddate = j.ddate)
)
SELECT cik, tag, ddate, count(*) AS n_rows, count(DISTINCT value) AS n_values,
       count(DISTINCT adsh) AS n_filings
FROM l GROUP BY cik, tag, ddate HAVING count(*) >= 2
