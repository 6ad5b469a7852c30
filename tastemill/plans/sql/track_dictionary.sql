-- Training tracks numbered from 0 by descending number of rows.
WITH train AS (
    SELECT user_id, track_id, count FROM plays_train
    WHERE user_id IS NOT NULL AND track_id IS NOT NULL AND count IS NOT NULL
)
SELECT track_id, (row_number() OVER (ORDER BY count(*) DESC, track_id) - 1)::INT AS track_id_index,
    count(*) AS n_rows
FROM train GROUP BY track_id
