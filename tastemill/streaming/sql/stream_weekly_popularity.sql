-- The ten tracks with most listeners in the seven days from each date.
WITH plays AS (
    SELECT DISTINCT * FROM play_log WHERE user_id IS NOT NULL AND track_id IS NOT NULL
), weekly AS (
    SELECT make_timestamp(epoch_us(played_at))::DATE - unnest(range(7))::INT AS week_start, user_id, track_id
    FROM plays WHERE played_at IS NOT NULL
), totals AS (
    SELECT week_start, track_id, count(DISTINCT user_id) AS n_listeners, count(*) AS n_plays
    FROM weekly GROUP BY week_start, track_id
)
SELECT week_start, row_number() OVER (PARTITION BY week_start ORDER BY n_listeners DESC, track_id)::INT AS pos,
    track_id, n_listeners, n_plays
FROM totals QUALIFY pos <= 10
