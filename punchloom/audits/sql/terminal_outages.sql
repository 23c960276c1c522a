WITH silences AS (
    SELECT terminal_id, received_at AS silent_from,
        lead(received_at) OVER (PARTITION BY terminal_id ORDER BY received_at) AS silent_until
    FROM (SELECT DISTINCT terminal_id, received_at FROM punches WHERE terminal_id IS NOT NULL)
    QUALIFY silent_until > silent_from + to_hours(24)
)
SELECT s.*, (epoch_us(silent_until) - epoch_us(silent_from)) // 60000000 AS silent_minutes,
    count(punched_at) AS held_punches, count(DISTINCT employee_id) AS held_badges
FROM silences s
LEFT JOIN punches p ON p.terminal_id = s.terminal_id
    AND punched_at > silent_from AND punched_at < silent_until AND received_at >= silent_until
GROUP BY ALL
