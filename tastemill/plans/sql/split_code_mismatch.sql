-- The training id behind each code that was fitted on validation alone.
WITH train AS (
    SELECT user_id, track_id, count FROM plays_train
    WHERE user_id IS NOT NULL AND track_id IS NOT NULL AND count IS NOT NULL
), validation AS (
    SELECT user_id, track_id, count FROM plays_validation
    WHERE user_id IS NOT NULL AND track_id IS NOT NULL AND count IS NOT NULL
), train_ids AS (
    SELECT 'user' AS side, user_id AS id, count(*) AS n_rows FROM train GROUP BY user_id
    UNION ALL
    SELECT 'track', track_id, count(*) FROM train GROUP BY track_id
), validation_ids AS (
    SELECT 'user' AS side, user_id AS id, count(*) AS n_rows FROM validation GROUP BY user_id
    UNION ALL
    SELECT 'track', track_id, count(*) FROM validation GROUP BY track_id
), train_codes AS (
    SELECT side, id, (row_number() OVER (PARTITION BY side ORDER BY n_rows DESC, id) - 1)::INT AS code
    FROM train_ids
), validation_codes AS (
    SELECT side, id, (row_number() OVER (PARTITION BY side ORDER BY n_rows DESC, id) - 1)::INT AS code
    FROM validation_ids
)
SELECT own.side, own.id, own.code AS validation_code, same_id.code AS train_code,
    same_code.id AS read_as, coalesce(same_code.id = own.id, false) AS agrees
FROM validation_codes own
LEFT JOIN train_codes same_id ON same_id.side = own.side AND same_id.id = own.id
LEFT JOIN train_codes same_code ON same_code.side = own.side AND same_code.code = own.code
