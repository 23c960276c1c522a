WITH plans AS (
    SELECT DISTINCT employee_id, expected_in, expected_out FROM roster
    WHERE expected_out > expected_in AND coalesce(shift NOT IN ('HOLIDAY', 'WEEKLY OFF'), true)
)
SELECT employee_id, a.expected_in AS first_in, a.expected_out AS first_out,
    b.expected_in AS second_in, b.expected_out AS second_out,
    (epoch_us(least(first_out, second_out)) - epoch_us(second_in)) // 60000000 AS overlap_minutes
FROM plans a JOIN plans b USING (employee_id)
WHERE (first_in, first_out) < (second_in, second_out) AND second_in < first_out
