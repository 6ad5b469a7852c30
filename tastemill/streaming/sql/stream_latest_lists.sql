-- Each user's newest list from each recommender.
WITH latest AS (
    SELECT * FROM served_lists WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, recommender ORDER BY served_at DESC, list_id DESC) = 1
)
SELECT user_id, recommender, list_id, make_timestamp(epoch_us(served_at)) AS served_at,
    coalesce([entry.track_id FOR entry IN recommendations IF entry.track_id IS NOT NULL], []) AS track_ids
FROM latest
