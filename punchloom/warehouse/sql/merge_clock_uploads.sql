-- uses: load_clock_uploads
SELECT l.employee_id, l.punched_at, l.terminal_id, min(u.received_at) AS received_at
FROM load_clock_uploads l
JOIN clock_uploads u USING (upload_id)
ANTI JOIN punches p ON p.employee_id = l.employee_id AND p.punched_at = l.punched_at
    AND p.terminal_id IS NOT DISTINCT FROM l.terminal_id
WHERE verdict = 'ok'
GROUP BY ALL
