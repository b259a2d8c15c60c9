-- The standard concept with the most similar label for each filer's own concept, from all pairs with a common word.
WITH label AS (
  SELECT DISTINCT tag, version, custom,
         list_sort(list_distinct(list_transform(regexp_extract_all(tlabel, '[\p{L}\p{Nd}]+'), lambda w: lower(w)))) AS words
  FROM tag WHERE abstract = 0
), own AS (SELECT tag, version, words, unnest(words) AS word FROM label WHERE custom = 1),
standard AS (SELECT DISTINCT tag, words, unnest(words) AS word FROM label WHERE custom = 0),
pair AS (
  SELECT o.tag, o.version, s.tag AS standard_tag, count(*) / (len(o.words) + len(s.words) - count(*)) AS similarity
  FROM own o JOIN standard s USING (word) GROUP BY o.tag, o.version, o.words, s.tag, s.words
), best AS (
  SELECT * FROM pair QUALIFY row_number() OVER (PARTITION BY tag, version ORDER BY similarity DESC, standard_tag) = 1
)
SELECT c.tag, c.version, b.standard_tag, coalesce(b.similarity, 0.0) AS similarity
FROM (SELECT DISTINCT tag, version FROM label WHERE custom = 1) c LEFT JOIN best b USING (tag, version)
