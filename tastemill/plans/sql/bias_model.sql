-- The global mean and the offset of every track and user.
WITH train AS (
    SELECT user_id, track_id, count FROM plays_train
    WHERE user_id IS NOT NULL AND track_id IS NOT NULL AND count IS NOT NULL
), overall AS (
    SELECT avg(count) AS mean, count(*) AS n_rows FROM train
), track_biases AS (
    SELECT track_id, avg(count - (SELECT mean FROM overall)) AS track_bias, count(*) AS n_rows
    FROM train GROUP BY track_id
), user_biases AS (
    SELECT user_id, avg(count - (SELECT mean FROM overall) - track_bias) AS user_bias, count(*) AS n_rows
    FROM train JOIN track_biases USING (track_id) GROUP BY user_id
)
SELECT 'global' AS kind, '' AS id, round(mean, 9) AS value, n_rows FROM overall
UNION ALL
SELECT 'track', track_id, round(track_bias, 9), n_rows FROM track_biases
UNION ALL
SELECT 'user', user_id, round(user_bias, 9), n_rows FROM user_biases
