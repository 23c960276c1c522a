SELECT * FROM leave_periods
WHERE leave_start <= DATE '2025-06-30' AND leave_end >= DATE '2025-06-01'
