-- Calendar quarters with no revenue row strictly between a company's first and last.
WITH q_j AS (
  SELECT s.cik, s.name, n.tag, n.ddate, n.value, s.period, n.footnote
  FROM num n JOIN sub s ON n.adsh = s.adsh
  WHERE n.qtrs = 1 AND s.form IN ('10-K', '10-Q') AND s.period IS NOT NULL
), q AS (
  SELECT * FROM (SELECT *, max(period) OVER (PARTITION BY cik, tag, ddate) AS mp FROM q_j)
  WHERE period = mp
),
rq AS (
  SELECT cik, tag, ddate, period, value, day,
         last_day(make_date(year(day), quarter(day) * 3, 1)) AS quarter_end,
         year(day) * 4 + quarter(day) - 1 AS qi,
         list_position(['Revenues', 'SalesRevenueNet', 'SalesRevenueServicesNet', 'SalesRevenueGoodsNet', 'RevenuesNetOfInterestExpense', 'RevenueFromContractWithCustomerExcludingAssessedTax', 'TotalRevenuesNetOfInterestExpense', 'TotalRevenuesAndOtherIncome'], tag) AS priority
  FROM (SELECT *, CASE WHEN ddate BETWEEN 10000101 AND 99991231
                       THEN try_strptime(CAST(ddate AS VARCHAR), '%Y%m%d')::DATE END AS day
        FROM q)
  WHERE list_contains(['Revenues', 'SalesRevenueNet', 'SalesRevenueServicesNet', 'SalesRevenueGoodsNet', 'RevenuesNetOfInterestExpense', 'RevenueFromContractWithCustomerExcludingAssessedTax', 'TotalRevenuesNetOfInterestExpense', 'TotalRevenuesAndOtherIncome'], tag) AND day IS NOT NULL
),
span AS (SELECT cik, min(qi) AS lo, max(qi) AS hi FROM rq GROUP BY cik),
dense AS (SELECT cik, unnest(range(lo, hi + 1)) AS qi FROM span)
SELECT d.cik, last_day(make_date(CAST(d.qi // 4 AS INT), CAST((d.qi % 4) * 3 + 3 AS INT), 1)) AS quarter_end
FROM dense d WHERE NOT EXISTS (SELECT 1 FROM rq r WHERE r.cik = d.cik AND r.qi = d.qi)
