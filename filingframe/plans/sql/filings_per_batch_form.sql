-- Filings, companies and reported numbers per delivery batch and form.
WITH f AS (SELECT adsh, count(*) AS n FROM num GROUP BY adsh)
SELECT s.batch, s.form, count(*) AS n_filings, count(DISTINCT s.cik) AS n_companies,
       CAST(coalesce(sum(f.n), 0) AS BIGINT) AS n_facts
FROM sub s LEFT JOIN f ON s.adsh = f.adsh GROUP BY s.batch, s.form
