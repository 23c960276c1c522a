-- A badge's time on site, cut at every arrival, departure and midnight.
-- uses: attendance_days
WITH stays AS (
    SELECT * FROM attendance_days
    WHERE state = 'worked' AND last_punch <= first_punch + to_hours(36)
), cuts AS (
    SELECT DISTINCT employee_id,
        unnest([first_punch, last_punch, first_punch::DATE + 1, first_punch::DATE + 2]) AS arrives
    FROM stays
), pieces AS (
    SELECT *, lead(arrives) OVER (PARTITION BY employee_id ORDER BY arrives) AS leaves FROM cuts
)
SELECT *, arrives::DATE AS work_date
FROM pieces p
SEMI JOIN stays s
    ON s.employee_id = p.employee_id AND arrives >= first_punch AND arrives < last_punch
