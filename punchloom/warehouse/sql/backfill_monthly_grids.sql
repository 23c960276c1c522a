-- uses: grid_sheets
SELECT try_cast(selection || '-01' AS DATE) AS month_start, employee_id, name,
    cardinality(day_cells)::INTEGER AS filled_days, all_hours AS total_hours,
    total_absent, total_leave
FROM grid_sheets
WHERE selection IN ('2025-01', '2025-02', '2025-03', '2025-04', '2025-05', '2025-06')
