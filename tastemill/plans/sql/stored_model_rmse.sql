-- The stored model's error against held-out counts.
WITH delivered AS (
    SELECT 'validation' AS split, user_id, track_id, count FROM plays_validation
    UNION ALL
    SELECT 'test' AS split, user_id, track_id, count FROM plays_test
), held_out AS (
    SELECT * FROM delivered WHERE user_id IS NOT NULL AND track_id IS NOT NULL AND count IS NOT NULL
), users AS MATERIALIZED (
    SELECT user_id, features::DOUBLE[] AS user_vector FROM user_factors
    WHERE len(features) = 8 AND len(list_filter(features, lambda x: isfinite(x))) = 8
), tracks AS MATERIALIZED (
    SELECT track_id, features::DOUBLE[] AS track_vector FROM track_factors
    WHERE len(features) = 8 AND len(list_filter(features, lambda x: isfinite(x))) = 8
), predictions AS (
    SELECT split, user_id, count, list_dot_product(user_vector, track_vector) AS prediction
    FROM held_out JOIN users USING (user_id) JOIN tracks USING (track_id)
), user_errors AS (
    SELECT split, sqrt(avg(pow(count - prediction, 2))) AS rmse FROM predictions GROUP BY split, user_id
)
SELECT name AS split, count(prediction) AS n_scored,
    (SELECT count(*) FROM held_out WHERE split = name) - count(prediction) AS n_dropped,
    sqrt(avg(pow(count - prediction, 2))) AS rmse,
    (SELECT avg(rmse) FROM user_errors WHERE split = name) AS mean_user_rmse,
    sqrt(avg(pow(count, 2))) AS zero_rmse
FROM (VALUES ('validation'), ('test')) splits (name) LEFT JOIN predictions ON split = name
GROUP BY name
