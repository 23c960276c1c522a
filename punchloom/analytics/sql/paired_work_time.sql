-- uses: punch_shift_matches
WITH taps AS (
    SELECT (employee_id, shift_date, shift, expected_in, expected_out) AS shift_id, *
    FROM punch_shift_matches
), kept AS (
    SELECT * FROM taps
    QUALIFY punch_no = 1
        OR punched_at - lag(punched_at) OVER (PARTITION BY shift_id ORDER BY punch_no)
            > to_seconds(60)
), stretches AS (
    SELECT *, row_number() OVER in_turn AS n,
        epoch_us(lead(punched_at) OVER in_turn) - epoch_us(punched_at) AS micros
    FROM kept
    WINDOW in_turn AS (PARTITION BY shift_id ORDER BY punch_no)
)
SELECT employee_id, shift_date, shift, expected_in, expected_out, count(*) AS kept_punches,
    (coalesce(sum(micros) FILTER (n % 2 = 1), 0) // 1000000)::BIGINT AS inside_seconds,
    (coalesce(sum(micros) FILTER (n % 2 = 0), 0) // 1000000)::BIGINT AS away_seconds,
    count(*) % 2 = 1 AS unpaired
FROM stretches
GROUP BY ALL
