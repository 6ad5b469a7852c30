-- Distinct plays per user and track, each pair assigned to a split by its hash.
WITH counts AS (
    SELECT user_id, track_id, count(DISTINCT play_id) AS count,
        ('0x' || substr(md5('split125|' || user_id || '|' || track_id), 1, 8))::BIGINT / pow(2, 32) AS draw
    FROM play_log WHERE user_id IS NOT NULL AND track_id IS NOT NULL
    GROUP BY user_id, track_id
)
SELECT CASE WHEN draw < 0.1 THEN 'test' WHEN draw < 0.2 THEN 'validation' ELSE 'train' END AS split,
    user_id, track_id, count
FROM counts
