-- Each held-out user's tracks, most played first.
WITH delivered AS (
    SELECT 'validation' AS split, user_id, track_id, count FROM plays_validation
    UNION ALL
    SELECT 'test' AS split, user_id, track_id, count FROM plays_test
), held_out AS (
    SELECT * FROM delivered WHERE user_id IS NOT NULL AND track_id IS NOT NULL AND count IS NOT NULL
), pairs AS (
    SELECT split, user_id, track_id, sum(count) AS total FROM held_out GROUP BY ALL
)
SELECT split, user_id, list(track_id ORDER BY total DESC, track_id) AS track_ids, count(*)::INT AS n_tracks
FROM pairs GROUP BY split, user_id
