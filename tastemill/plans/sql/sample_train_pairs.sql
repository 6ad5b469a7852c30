-- The training rows whose pair hashes into the lowest tenth.
WITH train AS (
    SELECT user_id, track_id, count FROM plays_train
    WHERE user_id IS NOT NULL AND track_id IS NOT NULL AND count IS NOT NULL
)
SELECT * FROM train
WHERE ('0x' || substr(md5('sample125|' || user_id || '|' || track_id), 1, 8))::BIGINT < 0.1 * pow(2, 32)
