-- The lines of the grids, with a column for each day of the month.
-- uses: sheets
SELECT *,
    day_cells[1] AS "01", day_cells[2] AS "02", day_cells[3] AS "03", day_cells[4] AS "04",
    day_cells[5] AS "05", day_cells[6] AS "06", day_cells[7] AS "07", day_cells[8] AS "08",
    day_cells[9] AS "09", day_cells[10] AS "10", day_cells[11] AS "11", day_cells[12] AS "12",
    day_cells[13] AS "13", day_cells[14] AS "14", day_cells[15] AS "15", day_cells[16] AS "16",
    day_cells[17] AS "17", day_cells[18] AS "18", day_cells[19] AS "19", day_cells[20] AS "20",
    day_cells[21] AS "21", day_cells[22] AS "22", day_cells[23] AS "23", day_cells[24] AS "24",
    day_cells[25] AS "25", day_cells[26] AS "26", day_cells[27] AS "27", day_cells[28] AS "28",
    day_cells[29] AS "29", day_cells[30] AS "30", day_cells[31] AS "31"
FROM sheets
WHERE reading = 'grid'
