WITH RECURSIVE split AS (
  SELECT doc_id, regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS spellings
  FROM documents
),
shingles AS (
  SELECT DISTINCT doc_id, string_agg(word, ' ') OVER onward AS shingle
  FROM (SELECT doc_id, unnest(spellings) AS word, generate_subscripts(spellings, 1) AS place FROM split)
  WINDOW onward AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING)
  QUALIFY count(*) OVER onward = 4 OR place = 1
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
  SELECT a.doc_id AS src, b.doc_id AS dst FROM sized a JOIN sized b USING (shingle)
  GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
),
reachable(doc_id, other) AS (
  SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, dst FROM reachable JOIN links ON src = other
)
SELECT doc_id, (SELECT count(*) FROM shingles s WHERE s.doc_id = r.doc_id) AS n_shingles, min(other) AS component_id
FROM reachable r GROUP BY doc_id
