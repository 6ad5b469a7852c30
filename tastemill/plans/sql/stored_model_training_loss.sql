-- The stored model's implicit-feedback objective, summed pair by pair.
WITH train AS (
    SELECT user_id, track_id, count FROM plays_train
    WHERE user_id IS NOT NULL AND track_id IS NOT NULL AND count IS NOT NULL
), users AS MATERIALIZED (
    SELECT user_id, features::DOUBLE[] AS user_vector FROM user_factors
    WHERE len(features) = 8 AND len(list_filter(features, lambda x: isfinite(x))) = 8
), tracks AS MATERIALIZED (
    SELECT track_id, features::DOUBLE[] AS track_vector FROM track_factors
    WHERE len(features) = 8 AND len(list_filter(features, lambda x: isfinite(x))) = 8
), scored AS (
    SELECT count, list_dot_product(user_vector, track_vector) AS score,
        list_dot_product(user_vector, user_vector) + list_dot_product(track_vector, track_vector) AS lengths
    FROM train JOIN users USING (user_id) JOIN tracks USING (track_id)
), terms AS (
    SELECT count(*) AS n_rows,
        (SELECT coalesce(sum(pow(list_dot_product(user_vector, track_vector), 2)), 0) FROM users, tracks)
            AS all_pairs_loss,
        coalesce(sum((1 + abs(count)) * pow((count > 0)::INT - score, 2) - pow(score, 2)), 0) AS observed_loss,
        0.01 * coalesce(sum(lengths) FILTER (count > 0), 0) AS penalty
    FROM scored
)
SELECT *, all_pairs_loss + observed_loss + penalty AS loss FROM terms
