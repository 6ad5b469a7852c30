-- Training counts plus one for every distinct logged play.
WITH train AS (
    SELECT user_id, track_id, count FROM plays_train
    WHERE user_id IS NOT NULL AND track_id IS NOT NULL AND count IS NOT NULL
), plays AS (
    SELECT DISTINCT * FROM play_log WHERE user_id IS NOT NULL AND track_id IS NOT NULL
), combined AS (
    SELECT user_id, track_id, count, false AS is_logged FROM train
    UNION ALL
    SELECT user_id, track_id, 1, true FROM plays
)
SELECT user_id, track_id, sum(count)::BIGINT AS count,
    count(*) FILTER (is_logged) AS n_new_plays, bool_and(is_logged) AS is_new
FROM combined GROUP BY user_id, track_id
