-- Current quarterly facts of companies that appear in the roster, each once.
WITH q_j AS (
  SELECT s.cik, s.name, n.tag, n.ddate, n.value, s.period, n.footnote
  FROM num n JOIN sub s ON n.adsh = s.adsh
  WHERE n.qtrs = 1 AND s.form IN ('10-K', '10-Q') AND s.period IS NOT NULL
), q AS (
  SELECT * FROM (SELECT *, max(period) OVER (PARTITION BY cik, tag, ddate) AS mp FROM q_j)
  WHERE period = mp
)
SELECT cik, name, tag, ddate, value, period, footnote FROM q
WHERE cik IN (SELECT cik FROM roster)
