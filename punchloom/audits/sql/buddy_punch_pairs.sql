WITH taps AS (SELECT DISTINCT employee_id, punched_at, terminal_id FROM punches)
SELECT a.employee_id AS badge_a, b.employee_id AS badge_b, count(*) AS meetings,
    count(DISTINCT least(a.punched_at, b.punched_at)::DATE) AS meeting_dates,
    min(least(a.punched_at, b.punched_at))::DATE AS first_date,
    max(least(a.punched_at, b.punched_at))::DATE AS last_date
FROM (SELECT *, date_trunc('hour', punched_at) + to_hours(unnest([-1, 0, 1])) AS near FROM taps) a
JOIN taps b ON b.terminal_id = a.terminal_id AND date_trunc('hour', b.punched_at) = near
WHERE a.employee_id < b.employee_id
    AND abs(epoch_us(a.punched_at) - epoch_us(b.punched_at)) <= 5000000
GROUP BY ALL
HAVING meeting_dates >= 15
