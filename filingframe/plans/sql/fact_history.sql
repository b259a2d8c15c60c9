-- Values of every fact over time: for each instant of acceptance the best row known by then.
WITH f AS (
  SELECT s.cik, n.tag, n.ddate, n.qtrs, n.value, s.period, s.accepted
  FROM num n JOIN sub s ON n.adsh = s.adsh
  WHERE s.form IN ('10-K', '10-Q') AND s.period IS NOT NULL AND (n.qtrs = 1 OR (n.qtrs = 4 AND s.fp = 'FY'))
), known AS (
  SELECT i.*, (SELECT arg_max(coalesce(CAST(f.value AS VARCHAR), 'none'),
                              (f.period, f.value IS NOT NULL, coalesce(f.value, 0)))
               FROM f WHERE f.cik = i.cik AND f.tag = i.tag AND f.ddate = i.ddate AND f.qtrs = i.qtrs
                 AND f.accepted <= i.accepted) AS best
  FROM (SELECT DISTINCT cik, tag, ddate, qtrs, accepted FROM f) i
), changed AS (
  SELECT * FROM known
  QUALIFY best IS DISTINCT FROM lag(best) OVER (PARTITION BY cik, tag, ddate, qtrs ORDER BY accepted)
)
SELECT cik, tag, ddate, qtrs, CAST(nullif(best, 'none') AS DECIMAL(28,4)) AS value, accepted AS known_from,
       lead(accepted) OVER (PARTITION BY cik, tag, ddate, qtrs ORDER BY accepted) AS known_to
FROM changed
