-- Quarterly net income of roster companies from 2011-09-30, once per roster row, numbered per company.
WITH j AS (
  SELECT s.cik, n.tag, n.ddate, n.value, s.period
  FROM num n JOIN sub s ON n.adsh = s.adsh
  WHERE n.qtrs = 1 AND s.form IN ('10-K', '10-Q') AND s.period IS NOT NULL
), q AS (
  SELECT * FROM (SELECT *, max(period) OVER (PARTITION BY cik, tag, ddate) AS mp FROM j)
  WHERE period = mp AND tag = 'NetIncomeLoss'
), d AS (
  SELECT cik, ddate, period, value,
         CASE WHEN ddate BETWEEN 10000101 AND 99991231
              THEN try_strptime(CAST(ddate AS VARCHAR), '%Y%m%d')::DATE END AS day
  FROM q
), r AS (
  SELECT d.cik, last_day(make_date(year(day), quarter(day) * 3, 1)) AS quarter_end,
         d.ddate, d.period, d.value
  FROM d JOIN roster ro ON ro.cik = d.cik
  WHERE day IS NOT NULL AND last_day(make_date(year(day), quarter(day) * 3, 1)) >= DATE '2011-09-30'
)
SELECT cik, quarter_end, ddate, period, value,
       CAST(row_number() OVER (PARTITION BY cik ORDER BY quarter_end, ddate, period,
                                            value NULLS LAST) AS INT) AS position
FROM r
