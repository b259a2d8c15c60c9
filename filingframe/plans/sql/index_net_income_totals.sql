-- Per quarter end, net income totals over the index members at that date.
WITH q_j AS (
  SELECT s.cik, s.name, n.tag, n.ddate, n.value, s.period, n.footnote
  FROM num n JOIN sub s ON n.adsh = s.adsh
  WHERE n.qtrs = 1 AND n.tag = 'NetIncomeLoss' AND s.form IN ('10-K', '10-Q') AND s.period IS NOT NULL
), q AS (
  SELECT * FROM (SELECT *, max(period) OVER (PARTITION BY cik, tag, ddate) AS mp FROM q_j)
  WHERE period = mp
),
ro AS (
  SELECT cik, member_name, start_text, end_text,
         try_strptime(trim(start_text), '%m/%d/%Y')::DATE AS start_date,
         try_strptime(trim(end_text), '%m/%d/%Y')::DATE AS end_date
  FROM roster
), cal AS (
  SELECT last_day(make_date(CAST(qi // 4 AS INT), CAST((qi % 4) * 3 + 3 AS INT), 1)) AS quarter_end
  FROM (SELECT unnest(range(2011 * 4 + 2, 2019 * 4 + 1 + 1)) AS qi)
), cover AS (
  SELECT ro.cik, cal.quarter_end FROM ro JOIN cal
    ON ro.start_date <= cal.quarter_end AND cal.quarter_end <= ro.end_date
),
d AS (SELECT *, CASE WHEN ddate BETWEEN 10000101 AND 99991231
                    THEN try_strptime(CAST(ddate AS VARCHAR), '%Y%m%d')::DATE END AS day FROM q),
one AS (
  SELECT * FROM (SELECT cik, value, last_day(make_date(year(day), quarter(day) * 3, 1)) AS quarter_end,
    row_number() OVER (PARTITION BY cik, last_day(make_date(year(day), quarter(day) * 3, 1))
                       ORDER BY ddate DESC, value DESC NULLS LAST) AS rn
    FROM d WHERE day IS NOT NULL) WHERE rn = 1
),
paired AS (SELECT o.* FROM one o WHERE EXISTS (
  SELECT 1 FROM cover c WHERE c.cik = o.cik AND c.quarter_end = o.quarter_end)),
t AS (
  SELECT quarter_end,
    CAST(CASE WHEN count(value) = count(*) THEN coalesce(sum(value), 0) END AS DECIMAL(38,4)) AS total,
    CAST(coalesce(sum(value), 0) AS DECIMAL(38,4)) AS total_known,
    count(*) AS n_reporting, count(*) - count(value) AS n_null
  FROM paired GROUP BY quarter_end
)
SELECT cal.quarter_end, CASE WHEN t.n_reporting IS NULL THEN CAST(0 AS DECIMAL(38,4)) ELSE t.total END AS total,
       coalesce(t.total_known, CAST(0 AS DECIMAL(38,4))) AS total_known,
       coalesce(t.n_reporting, 0) AS n_reporting, coalesce(t.n_null, 0) AS n_null
FROM cal LEFT JOIN t ON t.quarter_end = cal.quarter_end
