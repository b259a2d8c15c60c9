-- Each filing's filed quarter written like an archive name, checked against its batch.
WITH d AS (
  SELECT adsh, batch,
         CASE WHEN filed BETWEEN 10000101 AND 99991231
              THEN try_strptime(CAST(filed AS VARCHAR), '%Y%m%d')::DATE END AS day
  FROM sub
), l AS (
  SELECT adsh, batch, CAST(year(day) AS VARCHAR) || 'q' || CAST(quarter(day) AS VARCHAR) AS filed_label
  FROM d
)
SELECT adsh, filed_label, batch, coalesce(filed_label = batch, false) AS matches FROM l
