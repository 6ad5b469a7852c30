-- The stored model's score for every distinct play, or the reason why there is none.
WITH plays AS (
    SELECT DISTINCT * FROM play_log WHERE user_id IS NOT NULL AND track_id IS NOT NULL
), users AS MATERIALIZED (
    SELECT user_id, features::DOUBLE[] AS user_vector FROM user_factors
    WHERE len(features) = 8 AND len(list_filter(features, lambda x: isfinite(x))) = 8
), tracks AS MATERIALIZED (
    SELECT track_id, features::DOUBLE[] AS track_vector FROM track_factors
    WHERE len(features) = 8 AND len(list_filter(features, lambda x: isfinite(x))) = 8
)
SELECT play_id, user_id, track_id,
    CASE WHEN user_vector IS NULL THEN 'cold_user' WHEN track_vector IS NULL THEN 'cold_track'
        ELSE 'scored' END AS status,
    list_dot_product(user_vector, track_vector) AS score
FROM plays LEFT JOIN users USING (user_id) LEFT JOIN tracks USING (track_id)
