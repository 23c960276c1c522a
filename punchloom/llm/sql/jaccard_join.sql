-- Groups of documents that are linked by sharing 85% of their four-word shingles.
WITH RECURSIVE texts AS MATERIALIZED (
    SELECT doc_id, row_number() OVER (ORDER BY doc_id NULLS LAST) AS node,
           regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS MATERIALIZED (
    SELECT DISTINCT node, string_agg(word, ' ') OVER (
               PARTITION BY node ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS shingle
    FROM (SELECT node, len(words) AS n_words,
                 unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    QUALIFY place <= greatest(n_words - 3, 1)
), sized AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY node) AS size FROM shingles
), links AS MATERIALIZED (
    SELECT a.node, b.node AS partner
    FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.node, b.node, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reached(node, root) AS (
    SELECT node, node FROM texts
    UNION
    SELECT partner, root FROM reached JOIN links USING (node) WHERE root < partner
), roots AS (
    SELECT node, min(root) AS root FROM reached GROUP BY node
)
SELECT own.doc_id, coalesce(size, 0) AS n_shingles, keeper.doc_id AS component_id,
       count(*) OVER (PARTITION BY root) AS component_size
FROM texts own
JOIN roots USING (node)
LEFT JOIN (SELECT DISTINCT node, size FROM sized) USING (node)
JOIN texts keeper ON keeper.node = root
