-- Filings per reported period, all forms.
SELECT period, count(*) AS filings FROM sub GROUP BY period
