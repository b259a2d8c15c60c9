-- Days from period end to filing per form: count, range, mean and lower median.
WITH d AS (
  SELECT form,
         CAST(date_diff('day',
           CASE WHEN period BETWEEN 10000101 AND 99991231 THEN try_strptime(CAST(period AS VARCHAR), '%Y%m%d')::DATE END,
           CASE WHEN filed BETWEEN 10000101 AND 99991231 THEN try_strptime(CAST(filed AS VARCHAR), '%Y%m%d')::DATE END) AS INT) AS lag
  FROM sub
)
SELECT form, count(*) AS n, min(lag) AS min_lag, max(lag) AS max_lag,
       avg(lag)::DOUBLE AS avg_lag, CAST(quantile_disc(lag, 0.5) AS INT) AS median_lag
FROM d WHERE lag IS NOT NULL GROUP BY form
