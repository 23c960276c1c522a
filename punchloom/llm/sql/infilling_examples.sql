-- Each text cut between tokens at two places drawn from its id, with the middle moved to the end.
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS whole,
           regexp_extract_all(whole, '[A-Za-z]+|[^A-Za-z]') AS units, len(units) AS n,
           sha256('1:' || coalesce(doc_id::VARCHAR, whole)) AS digest,
           [('0x' || substr(digest, start, 8))::BIGINT FOR start IN [1, 9, 17, 25]] AS draws
    FROM documents
), cut AS (
    SELECT *, least(draws[1] % (n + 1), draws[2] % (n + 1)) AS prefix_end,
           greatest(draws[1] % (n + 1), draws[2] % (n + 1)) AS middle_end,
           CASE WHEN n = 0 OR regexp_matches(whole, '<[PSM]>') OR draws[3] % 100 >= 90 THEN 'plain'
                WHEN draws[4] % 100 < 20 THEN 'spm' ELSE 'psm' END AS form
    FROM drawn
), pieces AS (
    SELECT *, coalesce(array_to_string(units[1:prefix_end], ''), '') AS head,
           coalesce(array_to_string(units[prefix_end + 1:middle_end], ''), '') AS middle,
           coalesce(array_to_string(units[middle_end + 1:n], ''), '') AS tail
    FROM cut
)
SELECT doc_id, n, form,
       CASE WHEN form != 'plain' THEN length(head) END AS prefix_chars,
       CASE WHEN form != 'plain' THEN length(middle) END AS middle_chars,
       sha256(CASE form WHEN 'psm' THEN '<P>' || head || '<S>' || tail || '<M>' || middle
                        WHEN 'spm' THEN '<S>' || tail || '<P>' || head || '<M>' || middle
                        ELSE whole END) AS output_sha256,
       sha256(whole) AS restored_sha256
FROM pieces
