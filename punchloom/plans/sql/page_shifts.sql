-- uses: join_employees
SELECT * FROM join_employees ORDER BY 4, 1, 2, 3, 5, 6, 7 LIMIT 1000
