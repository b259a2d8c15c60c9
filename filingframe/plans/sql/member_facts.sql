-- Current quarterly facts of roster companies, once per roster row of the company.
WITH q_j AS (
  SELECT s.cik, s.name, n.tag, n.ddate, n.value, s.period, n.footnote
  FROM num n JOIN sub s ON n.adsh = s.adsh
  WHERE n.qtrs = 1 AND s.form IN ('10-K', '10-Q') AND s.period IS NOT NULL
), q AS (
  SELECT * FROM (SELECT *, max(period) OVER (PARTITION BY cik, tag, ddate) AS mp FROM q_j)
  WHERE period = mp
)
SELECT q.cik, q.name, q.tag, q.ddate, q.value, q.period, r.member_name, r.start_text, r.end_text
FROM q JOIN roster r ON r.cik = q.cik
