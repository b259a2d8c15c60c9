-- Presentation lines, filings and parenthetical lines per delivery batch and statement type.
SELECT s.batch, p.stmt, count(*) AS n_lines, count(DISTINCT p.adsh) AS n_filings,
       count(*) FILTER (WHERE p.inpth = 1) AS n_parenthetical
FROM pre p JOIN sub s ON s.adsh = p.adsh GROUP BY s.batch, p.stmt
