-- How widely and how evenly each recommender exposes the training catalogue.
WITH train AS (
    SELECT user_id, track_id, count FROM plays_train
    WHERE user_id IS NOT NULL AND track_id IS NOT NULL AND count IS NOT NULL
), chart AS (
    SELECT track_id, count(*) AS score FROM train GROUP BY track_id
), entries AS (
    SELECT recommender,
        generate_subscripts(recommendations, 1) AS pos, unnest(recommendations).track_id AS track_id
    FROM served_lists
), recommenders AS (
    SELECT DISTINCT recommender FROM served_lists
), exposures AS (
    SELECT recommender, score, count(pos) AS exposure,
        row_number() OVER (PARTITION BY recommender ORDER BY count(pos)) AS i, (SELECT count(*) FROM chart) AS n
    FROM (FROM recommenders, chart) LEFT JOIN entries USING (recommender, track_id)
    GROUP BY recommender, track_id, score
)
SELECT recommender, coalesce(sum(exposure), 0)::BIGINT AS n_entries, avg((exposure > 0)::INT) AS coverage,
    sum(exposure * score) / nullif(sum(exposure), 0) AS mean_popularity,
    sum((2 * i - n - 1) * exposure) / nullif(sum(n * exposure), 0) AS gini
FROM recommenders LEFT JOIN exposures USING (recommender) GROUP BY recommender
