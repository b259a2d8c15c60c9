-- All statement lines joined to every number of the filing for the line's concept.
SELECT p.adsh, p.stmt, p.report, p.line, p.inpth, p.plabel, p.tag, n.ddate, n.qtrs, n.coreg,
       n.value, p.negating
FROM pre p JOIN num n ON n.adsh = p.adsh AND n.tag = p.tag
