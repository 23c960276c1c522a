-- The fifty documents with the highest BM25 score, in whole numbers, for each benchmark item.
WITH texts AS MATERIALIZED (
    SELECT *, row_number() OVER () AS text_id,
           regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+') AS terms
    FROM (SELECT false AS is_item, doc_id, coalesce(text, '') AS text FROM documents
          UNION ALL BY NAME
          SELECT true AS is_item, item_id, coalesce(text, '') AS text FROM benchmark)
), sized AS (
    SELECT text_id, doc_id, terms, count(*) OVER () AS size,
           50 + (50 * len(terms) * size) // sum(len(terms)) OVER () AS factor
    FROM texts WHERE NOT is_item AND len(terms) > 0
), postings AS (
    SELECT text_id, doc_id, size, factor, term, count(*) AS occurrences,
           count(*) OVER (PARTITION BY term) AS holders
    FROM (SELECT * EXCLUDE (terms), unnest(terms) AS term FROM sized)
    GROUP BY text_id, doc_id, size, factor, term
), scored AS (
    SELECT item_id, doc_id,
           sum(floor(1000 * ln((2 * size + 2) / (2 * holders + 1)))::BIGINT
               * ((1000000000 * occurrences) // (1000 * occurrences + 20 * factor)))::BIGINT AS score
    FROM (SELECT DISTINCT item_id, unnest(terms) AS term FROM texts WHERE is_item)
    JOIN postings USING (term)
    GROUP BY item_id, text_id, doc_id
)
SELECT item_id,
       (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id NULLS LAST))::INT AS rank,
       doc_id, score
FROM scored WHERE score > 0
QUALIFY rank <= 50
