-- The stored model's top 500 unplayed tracks for each test user.
WITH train AS (
    SELECT user_id, track_id, count FROM plays_train
    WHERE user_id IS NOT NULL AND track_id IS NOT NULL AND count IS NOT NULL
), test AS (
    SELECT user_id, track_id, count FROM plays_test
    WHERE user_id IS NOT NULL AND track_id IS NOT NULL AND count IS NOT NULL
), users AS MATERIALIZED (
    SELECT user_id, features::DOUBLE[] AS user_vector FROM user_factors
    WHERE len(features) = 8 AND len(list_filter(features, lambda x: isfinite(x))) = 8
), tracks AS MATERIALIZED (
    SELECT track_id, features::DOUBLE[] AS track_vector FROM track_factors
    WHERE len(features) = 8 AND len(list_filter(features, lambda x: isfinite(x))) = 8
), served AS (
    SELECT * FROM users SEMI JOIN test USING (user_id)
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, track_id)::INT AS pos,
    track_id, score
FROM served, LATERAL (
    SELECT track_id, list_dot_product(user_vector, track_vector) AS score FROM tracks
    WHERE NOT EXISTS (FROM train WHERE train.user_id = served.user_id AND train.track_id = tracks.track_id)
    ORDER BY score DESC, track_id LIMIT 500
)
