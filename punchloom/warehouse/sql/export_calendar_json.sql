-- uses: pay_period_calendar, sheet_days
SELECT employee_id, c.name, shift_date, max(cell) AS cell
FROM pay_period_calendar c JOIN sheet_days USING (employee_id)
WHERE reading = 'calendar' AND shift_date BETWEEN DATE '2025-05-15' AND DATE '2025-06-15'
GROUP BY ALL
