-- uses: punch_pauses
SELECT employee_id, min(punched_at) AS punched_at, max(punched_at) AS last_tap_at,
    sum(copies)::BIGINT AS taps
FROM (
    SELECT *, count(*) FILTER (pause > to_seconds(60))
        OVER (PARTITION BY employee_id ORDER BY punched_at) AS burst_no
    FROM punch_pauses)
GROUP BY employee_id, burst_no
