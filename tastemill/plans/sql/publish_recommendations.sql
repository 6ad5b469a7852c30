-- The stored model's top 500 for every user, one row per user.
WITH users AS MATERIALIZED (
    SELECT user_id, features::DOUBLE[] AS user_vector FROM user_factors
    WHERE len(features) = 8 AND len(list_filter(features, lambda x: isfinite(x))) = 8
), tracks AS MATERIALIZED (
    SELECT track_id, features::DOUBLE[] AS track_vector FROM track_factors
    WHERE len(features) = 8 AND len(list_filter(features, lambda x: isfinite(x))) = 8
), entries AS (
    SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, track_id)::INT AS pos,
        track_id, score
    FROM users, LATERAL (
        SELECT track_id, list_dot_product(user_vector, track_vector) AS score FROM tracks
        ORDER BY score DESC, track_id LIMIT 500
    )
)
SELECT user_id, list(track_id ORDER BY pos) AS track_ids, max(score) AS first_score, min(score) AS last_score
FROM entries GROUP BY user_id
