-- Index members at every quarter end of 2011-09-30 to 2019-06-30 with covering spells.
WITH ro AS (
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
)
SELECT quarter_end, cik, count(*) AS n_spells FROM cover GROUP BY quarter_end, cik
