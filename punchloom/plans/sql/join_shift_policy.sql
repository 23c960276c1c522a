SELECT * EXCLUDE (shift_code)
FROM roster LEFT JOIN shift_policies ON trim(upper(shift), ' ') = trim(upper(shift_code), ' ')
