-- The track ids behind the first 500 codes.
WITH train AS (
    SELECT user_id, track_id, count FROM plays_train
    WHERE user_id IS NOT NULL AND track_id IS NOT NULL AND count IS NOT NULL
), track_codes AS (
    SELECT track_id, (row_number() OVER (ORDER BY count(*) DESC, track_id) - 1)::INT AS track_id_index,
        count(*) AS n_rows
    FROM train GROUP BY track_id
)
SELECT track_id_index, track_id FROM track_codes
WHERE track_id_index BETWEEN 0 AND 499
