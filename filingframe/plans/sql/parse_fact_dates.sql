-- Each distinct stored fact date with its calendar date and quarter end.
WITH d AS (
  SELECT ddate, count(*) AS n_rows,
         CASE WHEN ddate BETWEEN 10000101 AND 99991231
              THEN try_strptime(CAST(ddate AS VARCHAR), '%Y%m%d')::DATE END AS day
  FROM num GROUP BY ddate
)
SELECT ddate, day, last_day(make_date(year(day), quarter(day) * 3, 1)) AS quarter_end, n_rows
FROM d
