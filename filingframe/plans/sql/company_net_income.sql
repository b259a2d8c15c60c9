-- Latest quarterly net income rows of the smallest company id named with MERIDIAN CONSOLIDATED.
WITH c AS (SELECT min(cik) AS cik FROM sub WHERE contains(name, 'MERIDIAN CONSOLIDATED')),
j AS (
  SELECT s.cik, n.tag, n.ddate, n.value, s.period
  FROM num n JOIN sub s ON n.adsh = s.adsh
  WHERE n.qtrs = 1 AND s.form IN ('10-K', '10-Q') AND s.period IS NOT NULL
), m AS (SELECT cik, tag, ddate, max(period) AS mp FROM j GROUP BY cik, tag, ddate)
SELECT j.tag, j.ddate, j.period, j.value
FROM j JOIN m ON j.cik = m.cik AND j.tag = m.tag AND j.ddate = m.ddate AND j.period = m.mp
WHERE j.cik = (SELECT cik FROM c) AND j.tag IN ('NetIncomeLoss', 'ProfitLoss')
