-- Distinct plays per user and track.
WITH plays AS (
    SELECT DISTINCT * FROM play_log WHERE user_id IS NOT NULL AND track_id IS NOT NULL
)
SELECT user_id, track_id, count(*) AS count, make_timestamp(epoch_us(max(played_at))) AS last_played_at
FROM plays GROUP BY user_id, track_id
