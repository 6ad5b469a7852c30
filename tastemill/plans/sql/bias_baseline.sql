-- The bias model's validation error, overall and averaged per user.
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
), validation AS (
    SELECT user_id, track_id, count FROM plays_validation
    WHERE user_id IS NOT NULL AND track_id IS NOT NULL AND count IS NOT NULL
), predictions AS (
    SELECT user_id, track_id, count, user_bias IS NOT NULL AS in_train,
        (SELECT mean FROM overall) + coalesce(track_bias, 0) + coalesce(user_bias, 0) AS prediction
    FROM validation LEFT JOIN track_biases USING (track_id) LEFT JOIN user_biases USING (user_id)
), user_errors AS (
    SELECT sqrt(avg(pow(count - prediction, 2))) AS rmse FROM predictions GROUP BY user_id
)
SELECT (SELECT mean FROM overall) AS global_mean, count(*) AS n_rows, count(DISTINCT user_id) AS n_users,
    sqrt(avg(pow(count - prediction, 2))) AS rmse, (SELECT avg(rmse) FROM user_errors) AS mean_user_rmse
FROM predictions
