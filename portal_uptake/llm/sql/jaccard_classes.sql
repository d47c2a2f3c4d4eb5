WITH RECURSIVE docs AS (
    SELECT doc_id, regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size
    FROM (SELECT DISTINCT doc_id,
                 unnest([words[place:place + 3] FOR place IN range(1, greatest(len(words) - 2, 2))]) AS shingle
          FROM docs WHERE len(words) > 0)
), links AS (
    SELECT one.doc_id AS a, other.doc_id AS b
    FROM shingles AS one JOIN shingles AS other USING (shingle)
    GROUP BY a, b, one.size, other.size
    HAVING 100 * count(*) >= 85 * (one.size + other.size - count(*))
), reachable AS (
    SELECT doc_id, doc_id AS reached FROM docs
    UNION
    SELECT doc_id, b FROM reachable JOIN links ON a = reached
)
SELECT doc_id, (SELECT count(*) FROM shingles WHERE shingles.doc_id = reachable.doc_id) AS n_shingles,
       min(reached) AS component_id
FROM reachable GROUP BY doc_id
