SELECT * FROM roster WHERE shift_date BETWEEN DATE '2025-05-15' AND DATE '2025-06-15'
