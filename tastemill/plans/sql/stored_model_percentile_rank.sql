-- The share of the catalogue that outscores each user's validation tracks.
WITH validation AS (
    SELECT user_id, track_id, count FROM plays_validation
    WHERE user_id IS NOT NULL AND track_id IS NOT NULL AND count IS NOT NULL
), users AS MATERIALIZED (
    SELECT user_id, features::DOUBLE[] AS user_vector FROM user_factors
    WHERE len(features) = 8 AND len(list_filter(features, lambda x: isfinite(x))) = 8
), tracks AS MATERIALIZED (
    SELECT track_id, features::DOUBLE[] AS track_vector FROM track_factors
    WHERE len(features) = 8 AND len(list_filter(features, lambda x: isfinite(x))) = 8
), scored AS (
    SELECT user_id, count, user_vector, list_dot_product(user_vector, track_vector) AS score
    FROM validation JOIN users USING (user_id) JOIN tracks USING (track_id) WHERE count > 0
), placed AS (
    SELECT user_id, count,
        (SELECT avg(sign(list_dot_product(user_vector, track_vector) - score) + 1) / 2 FROM tracks) AS percentile
    FROM scored
)
SELECT user_id, count(*) AS n_rows, sum(percentile * count) / sum(count) AS percentile_rank
FROM placed GROUP BY user_id
