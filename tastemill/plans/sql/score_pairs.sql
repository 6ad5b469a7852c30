-- The stored model's score for every validation row that it has vectors for.
WITH validation AS (
    SELECT user_id, track_id, count FROM plays_validation
    WHERE user_id IS NOT NULL AND track_id IS NOT NULL AND count IS NOT NULL
), users AS MATERIALIZED (
    SELECT user_id, features::DOUBLE[] AS user_vector FROM user_factors
    WHERE len(features) = 8 AND len(list_filter(features, lambda x: isfinite(x))) = 8
), tracks AS MATERIALIZED (
    SELECT track_id, features::DOUBLE[] AS track_vector FROM track_factors
    WHERE len(features) = 8 AND len(list_filter(features, lambda x: isfinite(x))) = 8
)
SELECT user_id, track_id, count, list_dot_product(user_vector, track_vector) AS prediction
FROM validation JOIN users USING (user_id) JOIN tracks USING (track_id)
