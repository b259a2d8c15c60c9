-- Reported numbers per period of the filing that carried them.
SELECT s.period, count(*) AS facts FROM num n JOIN sub s ON n.adsh = s.adsh GROUP BY s.period
