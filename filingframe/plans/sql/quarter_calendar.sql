-- Dense calendar of quarter ends spanned by the filings' real period dates.
WITH d AS (
  SELECT try_strptime(CAST(period AS VARCHAR), '%Y%m%d')::DATE AS day
  FROM sub WHERE period BETWEEN 10000101 AND 99991231
), q AS (
  SELECT min(year(day) * 4 + quarter(day) - 1) AS lo, max(year(day) * 4 + quarter(day) - 1) AS hi
  FROM d WHERE day IS NOT NULL
), s AS (SELECT unnest(range(lo, hi + 1)) AS qi, lo FROM q WHERE lo IS NOT NULL)
SELECT last_day(make_date(CAST(qi // 4 AS INT), CAST((qi % 4) * 3 + 3 AS INT), 1)) AS quarter_end,
       CAST(qi - lo + 1 AS INT) AS position,
       CAST(qi // 4 AS VARCHAR) || 'q' || CAST(qi % 4 + 1 AS VARCHAR) AS label
FROM s
