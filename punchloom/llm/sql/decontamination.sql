-- The words of each document that lie in ten words in a row of a benchmark item, or all of a shorter.
WITH texts AS MATERIALIZED (
    SELECT *, row_number() OVER () AS text_id,
           regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id, coalesce(text, '') AS text FROM documents
          UNION ALL BY NAME
          SELECT true AS is_item, item_id, coalesce(text, '') AS text FROM benchmark)
), placed AS (
    SELECT text_id, is_item, item_id, len(words) AS n_words,
           unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM texts
), stretches AS MATERIALIZED (
    SELECT *, string_agg(word, ' ') OVER (
               PARTITION BY text_id, width ORDER BY place
               ROWS BETWEEN CURRENT ROW AND width - 1 FOLLOWING) AS passage
    FROM placed, (SELECT DISTINCT least(n_words, 10) AS width FROM placed WHERE is_item)
    QUALIFY place + width - 1 <= n_words
), hits AS (
    SELECT own.text_id, item.item_id, unnest(range(own.place, own.place + own.width)) AS place
    FROM stretches own JOIN stretches item USING (passage)
    WHERE NOT own.is_item AND item.is_item AND item.width = least(item.n_words, 10)
), found AS (
    SELECT text_id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR) AS items
    FROM hits GROUP BY text_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, found.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN found USING (text_id)
WHERE NOT is_item
