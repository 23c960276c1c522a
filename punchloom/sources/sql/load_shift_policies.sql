SELECT *,
    (SELECT count(*) FROM roster WHERE trim(upper(shift), ' ') = trim(upper(shift_code), ' '))
        AS roster_rows
FROM shift_policies
