-- Non-heading 2018 standard concepts with Revenue in the name.
SELECT tag, version, custom, abstract, datatype, iord, crdr, tlabel, doc, batch FROM tag
WHERE contains(tag, 'Revenue') AND contains(version, 'gaap') AND contains(version, '2018')
  AND abstract = 0
