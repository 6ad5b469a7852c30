-- The ten most popular tracks that each validation user has not played.
WITH train AS (
    SELECT user_id, track_id, count FROM plays_train
    WHERE user_id IS NOT NULL AND track_id IS NOT NULL AND count IS NOT NULL
), validation AS (
    SELECT user_id, track_id, count FROM plays_validation
    WHERE user_id IS NOT NULL AND track_id IS NOT NULL AND count IS NOT NULL
), chart AS (
    SELECT track_id, count(*) AS score FROM train GROUP BY track_id
), served AS (
    SELECT DISTINCT user_id FROM validation
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, track_id)::INT AS pos,
    track_id, score
FROM served, LATERAL (
    SELECT track_id, score FROM chart
    WHERE NOT EXISTS (FROM train WHERE train.user_id = served.user_id AND train.track_id = chart.track_id)
    ORDER BY score DESC, track_id LIMIT 10
)
