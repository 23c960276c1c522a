WITH labels AS (
    SELECT employee_id, shift_date, string_agg(code, '+' ORDER BY code) AS codes
    FROM (SELECT DISTINCT employee_id, shift_date, trim(upper(shift), ' ') AS code FROM roster)
    WHERE code IS NOT NULL
    GROUP BY ALL
)
SELECT a.codes AS from_shift, b.codes AS to_shift, count(*) AS transitions,
    count(DISTINCT a.employee_id) AS badges,
    count(*) / sum(count(*)) OVER (PARTITION BY a.codes) AS share
FROM labels a JOIN labels b ON b.employee_id = a.employee_id AND b.shift_date = a.shift_date + 1
GROUP BY a.codes, b.codes
