-- uses: presence_pieces
SELECT employee_id, work_date,
    (sum(micros) // 1000000)::BIGINT AS present_seconds,
    (sum(micros - greatest(by_day, 0)) // 1000000)::BIGINT AS night_seconds
FROM (
    SELECT *, epoch_us(leaves) - epoch_us(arrives) AS micros,
        epoch_us(least(leaves, work_date + TIME '22:00:00'))
            - epoch_us(greatest(arrives, work_date + TIME '06:00:00')) AS by_day
    FROM presence_pieces)
GROUP BY ALL
