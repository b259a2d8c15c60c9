-- Every filing's income statement lines with the numbers at its own period, one quarter long.
SELECT p.adsh, p.report, p.line, p.plabel, p.tag, n.value
FROM sub s
JOIN pre p ON p.adsh = s.adsh AND p.stmt = 'IS'
JOIN num n ON n.adsh = p.adsh AND n.tag = p.tag AND n.ddate = s.period AND n.qtrs = 1
WHERE s.period IS NOT NULL
