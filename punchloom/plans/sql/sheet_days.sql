-- The day rows of the monthly reports. A fact appears once per leave period that covers it.
-- uses: described_facts
WITH facts AS (
    SELECT *, row_number() OVER () AS fact_id
    FROM described_facts
    WHERE reading IN ('grid', 'calendar')
)
SELECT f.*,
    leave_start IS NOT NULL AS on_leave,
    row_number() OVER (PARTITION BY fact_id) AS copy_no,
    CASE
        WHEN on_leave THEN if(reading = 'grid', 'Leave', 'L')
        WHEN reading = 'grid' THEN coalesce(
            MAP {'H': 'Holiday', 'W': 'Weekly off',
                 'A': 'Absent', 'MP': 'Missing punch'}[grid_code],
            duration)
        ELSE coalesce(nullif(calendar_code, 'P'), if(net_micros > 0, duration, '-'))
    END AS cell,
    coalesce(net_micros, 0) AS all_micros,
    if(on_leave, 0, all_micros) AS non_leave_micros,
    if(rest_day, 0, non_leave_micros) AS workday_micros
FROM facts f
LEFT JOIN leave_periods l
    ON l.person_id = f.person_id AND shift_date BETWEEN leave_start AND leave_end
