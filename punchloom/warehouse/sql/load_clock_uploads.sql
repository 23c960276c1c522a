WITH lines AS (
    SELECT upload_id, terminal_id, generate_subscripts(parts, 1)::INTEGER AS line_no,
        regexp_replace(unnest(parts), '\r$', '') AS line
    FROM (SELECT *, string_split(file_text, chr(10)) AS parts FROM clock_uploads)
), fields AS (
    SELECT *, trim(split_part(line, chr(9), 1), ' ') AS badge,
        trim(split_part(line, chr(9), 2), ' ') AS time_text,
        try_strptime(time_text, '%Y-%m-%d %H:%M:%S') AS time_read
    FROM lines
    WHERE line != ''
)
SELECT upload_id, line_no, terminal_id,
    CASE WHEN NOT contains(line, chr(9)) THEN 'too_few_fields'
         WHEN badge = '' THEN 'no_badge'
         WHEN year(time_read) >= 1 AND strftime(time_read, '%Y-%m-%d %H:%M:%S') = time_text
             THEN 'ok'
         ELSE 'bad_time' END AS verdict,
    if(verdict = 'ok', badge, NULL) AS employee_id,
    if(verdict = 'ok', time_read, NULL) AS punched_at
FROM fields
