-- Each document's word triples, its partners that share 90 percent of them, and its component.
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
           concat_ws(' ', word, lead(word) OVER own, lead(word, 2) OVER own) AS shingle
    FROM (
        SELECT doc_id, len(words) AS n, unnest(words) AS word,
               generate_subscripts(words, 1) AS place
        FROM texts
    )
    WINDOW own AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n - 2, 1)
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other
    FROM sized a JOIN sized b USING (shingle)
    WHERE a.doc_id != b.doc_id AND 100 * least(a.size, b.size) >= 90 * greatest(a.size, b.size)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))
), reached AS (
    FROM links
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other
)
SELECT doc_id, (SELECT count(*) FROM shingles s WHERE s.doc_id = d.doc_id) AS n_shingles,
       least(doc_id, (SELECT min(other) FROM reached r WHERE r.doc_id = d.doc_id)) AS component_id,
       (SELECT count(*) FROM links l WHERE l.doc_id = d.doc_id) AS n_links
FROM documents d
