-- uses: shift_facts
SELECT * FROM shift_facts
