-- The stored model's top-500 metrics on validation and test.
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
), truth AS (
    SELECT DISTINCT split, user_id, track_id FROM held_out
), truth_sizes AS (
    SELECT split, user_id, count(*) AS n_truth FROM truth GROUP BY ALL
), served AS (
    SELECT * FROM truth_sizes JOIN users USING (user_id)
), entries AS (
    SELECT split, user_id, row_number() OVER (PARTITION BY split, user_id ORDER BY score DESC, track_id)::INT AS pos,
        track_id, score
    FROM served, LATERAL (
        SELECT track_id, list_dot_product(user_vector, track_vector) AS score FROM tracks
        ORDER BY score DESC, track_id LIMIT 500
    )
), hits AS (
    SELECT *, row_number() OVER (PARTITION BY split, user_id ORDER BY pos) AS nth
    FROM entries JOIN truth USING (split, user_id, track_id)
), scores AS (
    SELECT split, user_id, n_truth, count(pos) AS n_hits,
        coalesce(sum(nth / pos), 0) / n_truth AS ap,
        count(pos) FILTER (pos <= 500) / 500 AS precision_at_k,
        coalesce(sum(1 / log2(pos + 1)) FILTER (pos <= 500), 0)
            / list_sum(list_transform(range(least(500, n_truth)), lambda i: 1 / log2(i + 2))) AS ndcg_at_k
    FROM served LEFT JOIN hits USING (split, user_id)
    GROUP BY split, user_id, n_truth
)
SELECT name AS split, count(user_id) AS n_users,
    (SELECT count(*) FROM truth_sizes WHERE split = name) - count(user_id) AS n_cold_users,
    avg(ap) AS mean_ap, avg(precision_at_k) AS mean_precision, avg(ndcg_at_k) AS mean_ndcg
FROM (VALUES ('validation'), ('test')) splits (name) LEFT JOIN scores ON split = name
GROUP BY name
