-- Income statement lines of company 1000730's first filing for its latest period, with all numbers.
WITH per AS (SELECT max(period) AS p FROM sub WHERE cik = 1000730 AND period IS NOT NULL),
f AS (SELECT min(adsh) AS adsh FROM sub WHERE cik = 1000730 AND period = (SELECT p FROM per))
SELECT p.adsh, p.line, p.plabel, p.tag, n.ddate, n.qtrs, n.value
FROM pre p JOIN num n ON n.adsh = p.adsh AND n.tag = p.tag
WHERE p.stmt = 'IS' AND p.adsh = (SELECT adsh FROM f)
