-- Every exact name each company filed under, with first and last filed date.
SELECT cik, name, min(filed) AS first_filed, max(filed) AS last_filed, count(*) AS n_filings
FROM sub GROUP BY cik, name
