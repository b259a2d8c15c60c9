-- Statement lines about revenue in the filings of roster companies, one per roster row.
SELECT r.member_name, r.cik, s.period, p.line, p.plabel, p.tag
FROM roster r JOIN sub s ON s.cik = r.cik JOIN pre p ON p.adsh = s.adsh
WHERE contains(lower(p.tag), 'revenue')
