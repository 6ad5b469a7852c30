-- Every delivered row under neutral names, with the first reason why it cannot be used.
WITH delivered AS (
    SELECT 'train' AS split, user_id, track_id, count FROM plays_train
    UNION ALL
    SELECT 'validation' AS split, user_id, track_id, count FROM plays_validation
    UNION ALL
    SELECT 'test' AS split, user_id, track_id, count FROM plays_test
)
SELECT split, user_id, track_id AS item_id, count AS rating,
    CASE WHEN user_id IS NULL THEN 'null_user'
        WHEN track_id IS NULL THEN 'null_track'
        WHEN count IS NULL THEN 'null_count' END AS fault
FROM delivered
