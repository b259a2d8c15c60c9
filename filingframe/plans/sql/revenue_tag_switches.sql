-- Consecutive reported quarters of a company whose chosen revenue tags differ.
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
rep AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY cik, quarter_end
    ORDER BY priority, ddate DESC, period DESC, value DESC NULLS LAST) AS rn FROM rq)
  WHERE rn = 1
),
l AS (
  SELECT cik, quarter_end, tag,
         lag(quarter_end) OVER (PARTITION BY cik ORDER BY quarter_end) AS prev_quarter_end,
         lag(tag) OVER (PARTITION BY cik ORDER BY quarter_end) AS from_tag
  FROM rep
)
SELECT cik, quarter_end, prev_quarter_end, from_tag, tag AS to_tag
FROM l WHERE prev_quarter_end IS NOT NULL AND from_tag <> tag
