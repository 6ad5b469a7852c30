-- Each track's rows, listeners and plays, and the share of rows at or above it.
WITH train AS (
    SELECT user_id, track_id, count FROM plays_train
    WHERE user_id IS NOT NULL AND track_id IS NOT NULL AND count IS NOT NULL
)
SELECT track_id, count(*) AS score, count(DISTINCT user_id) AS n_listeners, sum(count)::BIGINT AS n_plays,
    sum(count(*)) OVER (ORDER BY count(*) DESC) / sum(count(*)) OVER () AS head_share
FROM train GROUP BY track_id
