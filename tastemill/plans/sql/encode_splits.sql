-- All splits in the codes of train.
WITH train AS (
    SELECT user_id, track_id, count FROM plays_train
    WHERE user_id IS NOT NULL AND track_id IS NOT NULL AND count IS NOT NULL
), user_codes AS (
    SELECT user_id, (row_number() OVER (ORDER BY count(*) DESC, user_id) - 1)::INT AS user_id_index,
        count(*) AS n_rows
    FROM train GROUP BY user_id
), track_codes AS (
    SELECT track_id, (row_number() OVER (ORDER BY count(*) DESC, track_id) - 1)::INT AS track_id_index,
        count(*) AS n_rows
    FROM train GROUP BY track_id
), delivered AS (
    SELECT 'train' AS split, user_id, track_id, count FROM plays_train
    UNION ALL
    SELECT 'validation' AS split, user_id, track_id, count FROM plays_validation
    UNION ALL
    SELECT 'test' AS split, user_id, track_id, count FROM plays_test
), plays AS (
    SELECT * FROM delivered WHERE user_id IS NOT NULL AND track_id IS NOT NULL AND count IS NOT NULL
)
SELECT split, user_id_index, track_id_index, count
FROM plays LEFT JOIN user_codes USING (user_id) LEFT JOIN track_codes USING (track_id)
