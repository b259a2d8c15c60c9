-- One-quarter values of every concept: reported, or the difference of two longer amounts.
WITH amount AS (
  SELECT cik, tag, uom, qtrs, ddate, period, value, year(day) * 4 + quarter(day) - 1 AS qi
  FROM (SELECT s.cik, n.tag, n.uom, n.qtrs, n.ddate, s.period, n.value,
               CASE WHEN n.ddate BETWEEN 10000101 AND 99991231
                    THEN try_strptime(CAST(n.ddate AS VARCHAR), '%Y%m%d')::DATE END AS day
        FROM num n JOIN sub s ON n.adsh = s.adsh
        WHERE s.form IN ('10-K', '10-Q') AND s.period IS NOT NULL AND n.value IS NOT NULL AND n.coreg IS NULL
          AND (n.qtrs IN (1, 2, 3) OR (n.qtrs = 4 AND s.fp = 'FY')) AND regexp_full_match(n.uom, '[A-Z]{3}'))
  WHERE day IS NOT NULL
), t AS (
  SELECT * FROM amount
  QUALIFY row_number() OVER (PARTITION BY cik, tag, uom, qi, qtrs ORDER BY ddate DESC, period DESC, value DESC) = 1
), choice AS (
  SELECT cik, tag, uom, qi, value, 1 AS span FROM t WHERE qtrs = 1
  UNION ALL
  SELECT t.cik, t.tag, t.uom, t.qi, t.value - b.value, t.qtrs
  FROM t JOIN t b ON b.cik = t.cik AND b.tag = t.tag AND b.uom = t.uom AND b.qi = t.qi - 1 AND b.qtrs = t.qtrs - 1
)
SELECT cik, tag, uom, last_day(make_date(CAST(qi // 4 AS INT), CAST((qi % 4) * 3 + 3 AS INT), 1)) AS quarter_end,
       CAST(value AS DECIMAL(38,4)) AS value, span
FROM choice QUALIFY row_number() OVER (PARTITION BY cik, tag, uom, qi ORDER BY span) = 1
