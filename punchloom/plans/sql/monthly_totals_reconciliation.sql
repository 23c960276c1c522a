-- uses: sheets
SELECT g.employee_id, g.name,
    g.all_minutes AS grid_minutes,
    g.workday_minutes AS paged_minutes,
    c.non_leave_minutes AS calendar_minutes,
    g.total_absent AS grid_absent,
    c.total_absent AS calendar_absent,
    grid_minutes = paged_minutes AND paged_minutes = calendar_minutes
        AND grid_absent = calendar_absent AS agrees
FROM sheets g
JOIN sheets c
    ON c.selection = g.selection
    AND c.employee_id = g.employee_id AND c.name IS NOT DISTINCT FROM g.name
WHERE g.selection = '2025-06' AND g.reading = 'grid' AND c.reading = 'calendar'
