-- Month ends three, six and nine months before each filing's period date.
WITH d AS (
  SELECT adsh, try_strptime(CAST(period AS VARCHAR), '%Y%m%d')::DATE AS day
  FROM sub WHERE period BETWEEN 10000101 AND 99991231
)
SELECT adsh, CAST(o AS INT) AS offset,
       last_day(CAST(date_trunc('month', day) + to_months(CAST(o AS INT)) AS DATE)) AS month_end
FROM d, (VALUES (-3), (-6), (-9)) t(o)
WHERE day IS NOT NULL
