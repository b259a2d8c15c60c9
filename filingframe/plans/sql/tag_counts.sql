-- Concept rows, distinct definitions ignoring the batch, and standard-taxonomy rows.
SELECT (SELECT count(*) FROM tag) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT tag, version, custom, abstract, datatype, iord, crdr,
                                              tlabel, doc FROM tag)) AS distinct_rows,
       (SELECT count(*) FROM tag WHERE contains(version, 'gaap')) AS gaap_rows
