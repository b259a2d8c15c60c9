-- First and last reported value sets of numbers reported at two or more periods.
WITH j AS (
  SELECT s.cik, n.tag, n.ddate, n.value, s.period
  FROM num n JOIN sub s ON n.adsh = s.adsh
  WHERE n.qtrs = 1 AND s.form IN ('10-K', '10-Q') AND s.period IS NOT NULL
), k AS (
  SELECT cik, tag, ddate, min(period) AS fp, max(period) AS lp, count(DISTINCT period) AS np
  FROM j GROUP BY cik, tag, ddate
), v AS (
  SELECT k.cik, k.tag, k.ddate, k.fp, k.lp,
    coalesce((SELECT list_sort(list(DISTINCT j.value)) FROM j WHERE j.cik = k.cik AND j.tag = k.tag
              AND j.ddate = k.ddate AND j.period = k.fp AND j.value IS NOT NULL), []) AS fv,
    coalesce((SELECT list_sort(list(DISTINCT j.value)) FROM j WHERE j.cik = k.cik AND j.tag = k.tag
              AND j.ddate = k.ddate AND j.period = k.lp AND j.value IS NOT NULL), []) AS lv
  FROM k WHERE np >= 2
)
SELECT cik, tag, ddate, fp AS first_period, lp AS last_period,
       CAST(fv AS DECIMAL(28,4)[]) AS first_values, CAST(lv AS DECIMAL(28,4)[]) AS last_values,
       fv <> lv AS changed
FROM v
