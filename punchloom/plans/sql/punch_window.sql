SELECT *,
    if(shift IN ('HOLIDAY', 'WEEKLY OFF'), shift_date + TIME '00:00:00', expected_in - to_hours(5))
        AS window_start,
    if(shift IN ('HOLIDAY', 'WEEKLY OFF'), shift_date + TIME '23:59:59', expected_out + to_hours(5))
        AS window_end
FROM roster
