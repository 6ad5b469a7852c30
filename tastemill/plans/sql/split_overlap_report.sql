-- Held-out rows by what train knows of their pair, user and track.
WITH train AS (
    SELECT user_id, track_id, count FROM plays_train
    WHERE user_id IS NOT NULL AND track_id IS NOT NULL AND count IS NOT NULL
), delivered AS (
    SELECT 'validation' AS split, user_id, track_id, count FROM plays_validation
    UNION ALL
    SELECT 'test' AS split, user_id, track_id, count FROM plays_test
), held_out AS (
    SELECT * FROM delivered WHERE user_id IS NOT NULL AND track_id IS NOT NULL AND count IS NOT NULL
), marked AS (
    SELECT *, user_id IN (SELECT user_id FROM train) AS has_user, track_id IN (SELECT track_id FROM train) AS has_track,
        EXISTS (FROM train WHERE train.user_id = held_out.user_id AND train.track_id = held_out.track_id) AS has_pair
    FROM held_out
)
SELECT split,
    CASE WHEN has_pair THEN 'leaked' WHEN has_user AND has_track THEN 'warm'
        WHEN has_track THEN 'cold_user' WHEN has_user THEN 'cold_track' ELSE 'cold_both' END AS status,
    count(*) AS n_rows, count(DISTINCT user_id) AS n_users, count(DISTINCT track_id) AS n_tracks,
    count(*) / sum(count(*)) OVER (PARTITION BY split) AS row_share
FROM marked GROUP BY split, status
