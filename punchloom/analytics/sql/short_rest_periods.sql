-- uses: attendance_days
SELECT d.employee_id, d.shift_date, p.shift_date AS previous_date,
    p.last_punch AS left_at, d.first_punch AS returned_at,
    greatest(epoch_us(d.first_punch) - epoch_us(p.last_punch), 0) // 60000000 AS rest_minutes
FROM (SELECT * FROM attendance_days WHERE state = 'worked') d
ASOF JOIN (SELECT * FROM attendance_days WHERE state = 'worked') p
    ON p.employee_id = d.employee_id AND p.shift_date < d.shift_date
WHERE d.first_punch < p.last_punch + to_hours(11)
