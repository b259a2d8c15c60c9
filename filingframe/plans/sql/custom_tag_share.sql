-- Per filing, its numbers, those using its own concepts, and their share.
SELECT adsh, count(*) AS n_facts, count(*) FILTER (WHERE version = adsh) AS n_custom,
       CAST(count(*) FILTER (WHERE version = adsh) AS DOUBLE) / count(*) AS share
FROM num GROUP BY adsh
