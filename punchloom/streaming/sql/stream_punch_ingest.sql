SELECT employee_id, punched_at, terminal_id, min(p.received_at) AS received_at,
    min(p.received_at) > punched_at + to_hours(24) AS late
FROM punches p
WHERE employee_id != '' AND punched_at <= p.received_at
GROUP BY employee_id, punched_at, terminal_id
