SELECT * FROM roster WHERE shift_date BETWEEN DATE '2025-06-01' AND DATE '2025-06-30'
