-- Quarantined numbers with the first failed check: orphan, bad_ddate, bad_qtrs, then repeat.
WITH n AS (
  SELECT *, row_number() OVER (PARTITION BY adsh, tag, version, coreg, ddate, qtrs, uom, value, footnote) AS copy
  FROM num
), r AS (
  SELECT n.*, CASE
    WHEN n.adsh NOT IN (SELECT adsh FROM sub) THEN 'orphan'
    WHEN NOT (n.ddate BETWEEN 10000101 AND 99991231)
         OR try_strptime(CAST(n.ddate AS VARCHAR), '%Y%m%d') IS NULL THEN 'bad_ddate'
    WHEN n.qtrs IS NULL OR n.qtrs NOT BETWEEN 0 AND 4 THEN 'bad_qtrs'
    WHEN copy > 1 THEN 'repeat' END AS reason
  FROM n
)
SELECT adsh, tag, version, coreg, ddate, qtrs, uom, value, footnote, reason FROM r
WHERE reason IS NOT NULL
