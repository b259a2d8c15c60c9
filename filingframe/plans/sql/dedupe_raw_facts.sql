-- Distinct raw numbers with the count of identical copies.
SELECT adsh, tag, version, coreg, ddate, qtrs, uom, value, footnote, count(*) AS copies
FROM num GROUP BY ALL
