-- uses: measured_days
WITH numbered AS (
    SELECT *,
        count(*) FILTER (NOT absent) OVER by_date AS spell_no,
        lead(shift_date) OVER by_date AS next_date
    FROM measured_days
    WHERE working
    WINDOW by_date AS (PARTITION BY employee_id ORDER BY shift_date)
)
SELECT employee_id, min(shift_date) AS spell_start, max(shift_date) AS spell_end,
    count(*) AS absent_days, last(next_date ORDER BY shift_date) AS returned_on
FROM numbered
WHERE absent
GROUP BY employee_id, spell_no
