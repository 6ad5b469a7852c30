-- Ten unplayed tracks per user, from the stored model or else by popularity.
WITH train AS (
    SELECT user_id, track_id, count FROM plays_train
    WHERE user_id IS NOT NULL AND track_id IS NOT NULL AND count IS NOT NULL
), delivered AS (
    SELECT 'train' AS split, user_id, track_id, count FROM plays_train
    UNION ALL
    SELECT 'validation' AS split, user_id, track_id, count FROM plays_validation
    UNION ALL
    SELECT 'test' AS split, user_id, track_id, count FROM plays_test
), plays AS (
    SELECT * FROM delivered WHERE user_id IS NOT NULL AND track_id IS NOT NULL AND count IS NOT NULL
), users AS MATERIALIZED (
    SELECT user_id, features::DOUBLE[] AS user_vector FROM user_factors
    WHERE len(features) = 8 AND len(list_filter(features, lambda x: isfinite(x))) = 8
), tracks AS MATERIALIZED (
    SELECT track_id, features::DOUBLE[] AS track_vector FROM track_factors
    WHERE len(features) = 8 AND len(list_filter(features, lambda x: isfinite(x))) = 8
), chart AS (
    SELECT track_id, count(*) AS score FROM train GROUP BY track_id
), warm AS (
    SELECT * FROM users SEMI JOIN plays USING (user_id)
), cold AS (
    SELECT DISTINCT user_id FROM plays ANTI JOIN users USING (user_id)
), personal AS (
    SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, track_id)::INT AS pos,
        track_id, score
    FROM warm, LATERAL (
        SELECT track_id, list_dot_product(user_vector, track_vector) AS score FROM tracks
        WHERE NOT EXISTS (FROM train WHERE train.user_id = warm.user_id AND train.track_id = tracks.track_id)
        ORDER BY score DESC, track_id LIMIT 10
    )
), popular AS (
    SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, track_id)::INT AS pos,
        track_id, score
    FROM cold, LATERAL (
        SELECT track_id, score FROM chart
        WHERE NOT EXISTS (FROM train WHERE train.user_id = cold.user_id AND train.track_id = chart.track_id)
        ORDER BY score DESC, track_id LIMIT 10
    )
)
SELECT *, 'model' AS source FROM personal
UNION ALL
SELECT *, 'popularity' FROM popular
