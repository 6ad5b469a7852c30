-- The ten tracks with the greatest cosine to each played track.
WITH train AS (
    SELECT user_id, track_id, count FROM plays_train
    WHERE user_id IS NOT NULL AND track_id IS NOT NULL AND count IS NOT NULL
), tracks AS MATERIALIZED (
    SELECT track_id, features::DOUBLE[] AS track_vector FROM track_factors
    WHERE len(features) = 8 AND len(list_filter(features, lambda x: isfinite(x))) = 8
), directed AS (
    SELECT track_id, track_vector, sqrt(list_dot_product(track_vector, track_vector)) AS length
    FROM tracks WHERE list_bool_or(list_transform(track_vector, lambda x: x <> 0))
), played AS (
    SELECT * FROM directed SEMI JOIN train USING (track_id)
)
SELECT track_id, row_number() OVER (PARTITION BY track_id ORDER BY similarity DESC, similar_track_id)::INT AS pos,
    similar_track_id, similarity
FROM played, LATERAL (
    SELECT other.track_id AS similar_track_id,
        round(list_dot_product(played.track_vector, other.track_vector) / played.length / other.length, 9) AS similarity
    FROM directed other WHERE other.track_id <> played.track_id
    ORDER BY similarity DESC, similar_track_id LIMIT 10
)
