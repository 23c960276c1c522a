-- uses: join_employees
SELECT * FROM join_employees WHERE shift ILIKE '%n_ght%'
