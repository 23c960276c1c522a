SELECT trim(upper(coalesce(shift, policy_code)), ' ') AS shift_code,
    count(shift) AS roster_rows, count(policy_code) AS policy_rows,
    count(DISTINCT employee_id) AS badges,
    list_sort(list_distinct(list(shift))) AS spellings,
    count(*) FILTER (
        trim(upper(shift), ' ') IN ('HOLIDAY', 'WEEKLY OFF')
        AND shift NOT IN ('HOLIDAY', 'WEEKLY OFF')
    ) AS misread_rest_rows
FROM (
    SELECT shift, employee_id FROM roster
    UNION ALL BY NAME
    SELECT shift_code AS policy_code FROM shift_policies)
WHERE shift IS NOT NULL OR policy_code IS NOT NULL
GROUP BY 1
