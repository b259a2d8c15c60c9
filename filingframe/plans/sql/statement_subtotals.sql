-- Places where lines stand above a total as they do where they add up to it, from all runs of lines.
WITH line AS (
  SELECT DISTINCT adsh, report, line, tag, version, negating FROM pre WHERE inpth = 0
), item AS (
  SELECT l.adsh, l.report, n.ddate, n.qtrs, n.uom, l.line, l.tag,
         max(n.value) * CASE WHEN l.negating = 1 THEN -1 ELSE 1 END AS amount
  FROM line l JOIN num n ON n.adsh = l.adsh AND n.tag = l.tag AND n.version = l.version
  WHERE n.coreg IS NULL AND n.value IS NOT NULL
  GROUP BY l.adsh, l.report, n.ddate, n.qtrs, n.uom, l.line, l.tag, l.version, l.negating
), col AS (
  SELECT s.cik, i.adsh, report, ddate, qtrs, uom, list(line ORDER BY line) AS lines, list(tag ORDER BY line) AS tags,
         list(amount ORDER BY line) AS amounts
  FROM item i JOIN sub s ON s.adsh = i.adsh GROUP BY ALL
), run AS (
  SELECT *, unnest(range(1, total - 1)) AS first FROM (SELECT *, unnest(range(3, len(tags) + 1)) AS total FROM col)
), place AS (
  SELECT cik, adsh, report, ddate, qtrs, uom, lines[total] AS line, lines[first] AS first_line, tags[total] AS total_tag,
         tags[first:total - 1] AS parts, amounts[total] AS amount,
         amounts[total] - list_sum(amounts[first:total - 1]) AS difference
  FROM run
), rule AS (SELECT DISTINCT cik, total_tag, parts FROM place WHERE difference = 0 AND amount <> 0)
SELECT adsh, report, ddate, qtrs, uom, line, first_line, total_tag, parts, CAST(amount AS DECIMAL(28,4)) AS amount,
       CAST(difference AS DECIMAL(38,4)) AS difference
FROM place JOIN rule USING (cik, total_tag, parts)
