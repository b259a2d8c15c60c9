-- Filings filed more than 120 days after their period end.
WITH d AS (
  SELECT adsh, cik, form, period, filed, batch,
         CAST(date_diff('day',
           CASE WHEN period BETWEEN 10000101 AND 99991231 THEN try_strptime(CAST(period AS VARCHAR), '%Y%m%d')::DATE END,
           CASE WHEN filed BETWEEN 10000101 AND 99991231 THEN try_strptime(CAST(filed AS VARCHAR), '%Y%m%d')::DATE END) AS INT) AS lag_days
  FROM sub
)
SELECT adsh, cik, form, period, filed, lag_days, batch FROM d WHERE lag_days > 120
