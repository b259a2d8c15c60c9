-- Per delivery batch: rows, distinct rows, repeats and rows occurring more than once.
WITH g AS (
  SELECT s.batch, n.adsh, n.tag, n.version, n.coreg, n.ddate, n.qtrs, n.uom, n.value, n.footnote,
         count(*) AS c
  FROM num n LEFT JOIN sub s ON s.adsh = n.adsh GROUP BY ALL
)
SELECT batch, CAST(sum(c) AS BIGINT) AS n_rows, count(*) AS n_distinct,
       CAST(sum(c) - count(*) AS BIGINT) AS n_repeats, count(*) FILTER (WHERE c > 1) AS n_repeated_keys
FROM g GROUP BY batch
