-- Size, sparsity, bad values, repeats and skew of each split.
WITH delivered AS (
    SELECT 'train' AS split, user_id, track_id, count FROM plays_train
    UNION ALL
    SELECT 'validation' AS split, user_id, track_id, count FROM plays_validation
    UNION ALL
    SELECT 'test' AS split, user_id, track_id, count FROM plays_test
), plays AS (
    SELECT * FROM delivered WHERE user_id IS NOT NULL AND track_id IS NOT NULL AND count IS NOT NULL
), pairs AS (
    SELECT split, user_id, track_id, count(*) AS n FROM plays GROUP BY ALL
), users AS (
    SELECT split, user_id, count(*) AS n FROM plays GROUP BY ALL
), figures AS (
    SELECT name AS split,
        (SELECT count(*) FROM delivered WHERE split = name) AS n_delivered,
        (SELECT count(*) FROM plays WHERE split = name) AS n_rows,
        (SELECT count(*) FROM users WHERE split = name) AS n_users,
        (SELECT count(DISTINCT track_id) FROM plays WHERE split = name) AS n_tracks,
        (SELECT count(*) FROM pairs WHERE split = name) AS n_pairs,
        (SELECT count(*) FROM pairs WHERE split = name AND n > 1) AS n_repeated_pairs,
        (SELECT count(*) FROM plays WHERE split = name AND count <= 0) AS n_nonpositive,
        (SELECT max(count) FROM plays WHERE split = name) AS max_count,
        (SELECT max(n) FROM users WHERE split = name) AS top_user_rows
    FROM (VALUES ('train'), ('validation'), ('test')) splits (name)
)
SELECT split, n_delivered - n_rows AS n_null_rows, n_rows, n_users, n_tracks, n_pairs, n_repeated_pairs,
    n_nonpositive, max_count, n_pairs / nullif(n_users * n_tracks, 0) AS density,
    top_user_rows / n_rows AS top_user_share
FROM figures
