-- uses: daily_status
SELECT * FROM daily_status WHERE status ILIKE '%leave%'
