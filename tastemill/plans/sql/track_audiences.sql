-- Each track's ten best-scoring users among those who have not played it.
WITH train AS (
    SELECT user_id, track_id, count FROM plays_train
    WHERE user_id IS NOT NULL AND track_id IS NOT NULL AND count IS NOT NULL
), users AS MATERIALIZED (
    SELECT user_id, features::DOUBLE[] AS user_vector FROM user_factors
    WHERE len(features) = 8 AND len(list_filter(features, lambda x: isfinite(x))) = 8
), tracks AS MATERIALIZED (
    SELECT track_id, features::DOUBLE[] AS track_vector FROM track_factors
    WHERE len(features) = 8 AND len(list_filter(features, lambda x: isfinite(x))) = 8
)
SELECT track_id, row_number() OVER (PARTITION BY track_id ORDER BY score DESC, user_id)::INT AS pos,
    user_id, score
FROM tracks, LATERAL (
    SELECT user_id, list_dot_product(user_vector, track_vector) AS score FROM users
    WHERE NOT EXISTS (FROM train WHERE train.user_id = users.user_id AND train.track_id = tracks.track_id)
    ORDER BY score DESC, user_id LIMIT 10
)
