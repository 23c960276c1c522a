-- uses: join_employees
SELECT *, count(*) OVER () AS total_records FROM join_employees
