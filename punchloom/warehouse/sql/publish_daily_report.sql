-- uses: daily_rows
SELECT date_trunc('month', shift_date)::DATE AS month_start, status, count(*) AS row_count,
    count(DISTINCT employee_id) AS badges, sum(punch_count)::BIGINT AS punch_total,
    sum(total_ot[1:2]::INTEGER * 60 + total_ot[4:5]::INTEGER)::BIGINT AS overtime_minutes
FROM daily_rows
GROUP BY ALL
