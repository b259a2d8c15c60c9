-- Latest one-quarter numbers with ties broken: one row per company, concept and date.
WITH j AS (
  SELECT s.cik, n.tag, n.ddate, s.name, n.value, s.period, n.footnote,
         row_number() OVER (PARTITION BY s.cik, n.tag, n.ddate
           ORDER BY s.period DESC, n.value DESC NULLS LAST, s.name DESC NULLS LAST,
                    n.footnote DESC NULLS LAST) AS rn
  FROM num n JOIN sub s ON n.adsh = s.adsh
  WHERE n.qtrs = 1 AND s.form IN ('10-K', '10-Q') AND s.period IS NOT NULL
)
SELECT cik, tag, ddate, name, value, period, footnote FROM j WHERE rn = 1
