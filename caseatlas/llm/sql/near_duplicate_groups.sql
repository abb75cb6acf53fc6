WITH RECURSIVE worded AS (
  SELECT doc_id, regexp_extract_all(translate(coalesce(text, ''),
    'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
  FROM documents
), shingles AS (
  SELECT DISTINCT doc_id, unnest([array_to_string(words[i:i + 2], ' ')
    FOR i IN generate_series(1, greatest(len(words) - 2, 1))]) AS shingle
  FROM worded WHERE len(words) > 0
), sizes AS (
  SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), pairs AS (
  SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
  FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
  SELECT one, other, a.n + b.n = 2 * shared AS equal
  FROM pairs JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
  WHERE 100 * shared >= 90 * (a.n + b.n - shared)
), reached AS (
  SELECT doc_id, doc_id AS target FROM documents
  UNION
  SELECT doc_id, other FROM reached JOIN links ON one = target
)
SELECT doc_id, n AS n_shingles, min(target) AS component_id,
  coalesce((SELECT min(other) FROM links WHERE one = doc_id AND equal), doc_id) AS copy_of
FROM sizes JOIN reached USING (doc_id)
GROUP BY doc_id, n
