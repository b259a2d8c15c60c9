-- Each amendment with the latest original filed on or before it, and the days between.
WITH a AS (
  SELECT adsh, cik, form, period, filed, left(form, length(form) - 2) AS base
  FROM sub WHERE period IS NOT NULL AND form LIKE '%/A'
), o AS (
  SELECT a.adsh, s.adsh AS original_adsh, s.filed AS ofiled,
         row_number() OVER (PARTITION BY a.adsh ORDER BY s.filed DESC, s.adsh DESC) AS rn
  FROM a JOIN sub s ON s.cik = a.cik AND s.period = a.period AND s.form = a.base AND s.filed <= a.filed
)
SELECT a.adsh, a.cik, a.form, a.period, o.original_adsh,
       CAST(date_diff('day', try_strptime(CAST(o.ofiled AS VARCHAR), '%Y%m%d')::DATE,
                             try_strptime(CAST(a.filed AS VARCHAR), '%Y%m%d')::DATE) AS INT) AS lag_days
FROM a LEFT JOIN o ON o.adsh = a.adsh AND o.rn = 1
