-- Each served list next to its user's validation tracks.
WITH validation AS (
    SELECT user_id, track_id, count FROM plays_validation
    WHERE user_id IS NOT NULL AND track_id IS NOT NULL AND count IS NOT NULL
), pairs AS (
    SELECT user_id, track_id, sum(count) AS total FROM validation GROUP BY ALL
), truths AS (
    SELECT user_id, list(track_id ORDER BY total DESC, track_id) AS truth FROM pairs GROUP BY user_id
)
SELECT list_id, user_id, coalesce(list_transform(recommendations, lambda entry: entry.track_id), []) AS predicted, truth
FROM served_lists JOIN truths USING (user_id)
