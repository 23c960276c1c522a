-- uses: presence_pieces
WITH steps AS (
    SELECT work_date, arrives AS moment, 1 AS step FROM presence_pieces
    UNION ALL
    SELECT work_date, leaves, -1 FROM presence_pieces
), levels AS (
    SELECT *, sum(step) OVER (PARTITION BY work_date ORDER BY moment)::BIGINT AS badges FROM steps
)
SELECT work_date, max(badges) AS peak_badges, first(moment ORDER BY badges DESC, moment) AS peak_at
FROM levels
GROUP BY work_date
