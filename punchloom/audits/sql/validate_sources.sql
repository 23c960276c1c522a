WITH badges AS (
    SELECT employee_id, count(*) AS holders FROM employees GROUP BY ALL
), codes AS (
    SELECT trim(upper(shift_code), ' ') AS code, count(*) AS policies
    FROM shift_policies GROUP BY ALL
), checks (table_name, total_rows, broken) AS (
    SELECT 'punches', count(*), MAP {
        'null_field': count(*) FILTER (employee_id IS NULL OR punched_at IS NULL),
        'unknown_badge': count(employee_id) - count(holders),
        'future_time': count(*) FILTER (punched_at > received_at)}
    FROM punches LEFT JOIN badges USING (employee_id)
    UNION ALL
    SELECT 'roster', count(*), MAP {
        'null_field': count(*) FILTER (employee_id IS NULL OR shift_date IS NULL),
        'unknown_badge': count(employee_id) - count(holders),
        'bad_plan':
            count(*) FILTER (working AND coalesce(planned, 0) NOT BETWEEN 1 AND 86400000000),
        'no_policy': count(*) FILTER (working AND policies IS NULL)}
    FROM (
        SELECT *, coalesce(shift NOT IN ('HOLIDAY', 'WEEKLY OFF'), true) AS working,
            epoch_us(expected_out) - epoch_us(expected_in) AS planned
        FROM roster)
    LEFT JOIN badges USING (employee_id)
    LEFT JOIN codes ON code = trim(upper(shift), ' ')
    UNION ALL
    SELECT 'employees', count(*), MAP {
        'null_field': count(*) FILTER (person_id IS NULL OR employee_id IS NULL),
        'shared_badge': count(*) FILTER (holders > 1)}
    FROM employees LEFT JOIN badges USING (employee_id)
    UNION ALL
    SELECT 'leave_periods', count(*), MAP {
        'bad_range': count(*) - count(*) FILTER (leave_end >= leave_start),
        'unknown_person':
            count(*) - count(*) FILTER (person_id IN (SELECT person_id FROM employees)),
        'unknown_type':
            count(*) - count(*) FILTER (leave_type_id IN (SELECT leave_type_id FROM leave_types))}
    FROM leave_periods
    UNION ALL
    SELECT 'shift_policies', count(*), MAP {'repeated_code': count(*) FILTER (policies > 1)}
    FROM shift_policies LEFT JOIN codes ON code = trim(upper(shift_code), ' ')
)
SELECT table_name, unnest(map_keys(broken)) AS rule, unnest(map_values(broken)) AS bad_rows,
    total_rows
FROM checks
