-- The twenty most reported concepts with exact counts.
SELECT tag, approx_count, CAST(rank AS INT) AS rank FROM (
  SELECT tag, count(*) AS approx_count,
         row_number() OVER (ORDER BY count(*) DESC, tag) AS rank
  FROM num GROUP BY tag
) WHERE rank <= 20
