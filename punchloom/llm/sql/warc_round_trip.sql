-- Of pages with equal payloads, the one with the greatest id is the response and the others revisit it.
WITH captures AS (
    SELECT page_id, strlen(payload) AS payload_bytes, unhex(sha1(payload))::BIT::VARCHAR AS bits,
           max(page_id) OVER (PARTITION BY payload) AS response
    FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages)
)
SELECT page_id, payload_bytes,
       array_to_string(
           [substr('ABCDEFGHIJKLMNOPQRSTUVWXYZ234567', substr(bits, place, 5)::BIT::INTEGER + 1, 1)
            FOR place IN range(1, 160, 5)], '') AS payload_digest,
       if(page_id IS DISTINCT FROM response, 'revisit', 'response') AS record_type,
       if(page_id IS DISTINCT FROM response, response, NULL) AS refers_to
FROM captures
