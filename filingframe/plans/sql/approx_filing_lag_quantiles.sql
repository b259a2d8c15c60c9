-- Exact lower median and 90th percentile of filing lag per form.
WITH d AS (
  SELECT form,
         CAST(date_diff('day',
           CASE WHEN period BETWEEN 10000101 AND 99991231 THEN try_strptime(CAST(period AS VARCHAR), '%Y%m%d')::DATE END,
           CASE WHEN filed BETWEEN 10000101 AND 99991231 THEN try_strptime(CAST(filed AS VARCHAR), '%Y%m%d')::DATE END) AS INT) AS lag
  FROM sub
)
SELECT form, count(*) AS n, CAST(quantile_disc(lag, 0.5) AS INT) AS p50,
       CAST(quantile_disc(lag, 0.9) AS INT) AS p90
FROM d WHERE lag IS NOT NULL GROUP BY form
