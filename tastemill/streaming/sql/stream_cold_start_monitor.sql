-- Each day's plays that involve a user or track which train lacks.
WITH train AS (
    SELECT user_id, track_id, count FROM plays_train
    WHERE user_id IS NOT NULL AND track_id IS NOT NULL AND count IS NOT NULL
), plays AS (
    SELECT DISTINCT * FROM play_log WHERE user_id IS NOT NULL AND track_id IS NOT NULL
), marked AS (
    SELECT make_timestamp(epoch_us(received_at))::DATE AS received_date, user_id, track_id,
        user_id NOT IN (SELECT user_id FROM train) AS is_cold_user,
        track_id NOT IN (SELECT track_id FROM train) AS is_cold_track
    FROM plays
)
SELECT received_date, count(*) AS n_plays, count(*) FILTER (is_cold_user OR is_cold_track) AS n_cold_plays,
    avg((is_cold_user OR is_cold_track)::INT) AS cold_share,
    count(DISTINCT user_id) FILTER (is_cold_user) AS n_cold_users,
    count(DISTINCT track_id) FILTER (is_cold_track) AS n_cold_tracks
FROM marked GROUP BY received_date
