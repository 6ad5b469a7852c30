-- The stored codes, followed by new ones for the other training ids.
WITH train AS (
    SELECT user_id, track_id, count FROM plays_train
    WHERE user_id IS NOT NULL AND track_id IS NOT NULL AND count IS NOT NULL
), train_ids AS (
    SELECT 'user' AS side, user_id AS id, count(*) AS n_rows FROM train GROUP BY user_id
    UNION ALL
    SELECT 'track', track_id, count(*) FROM train GROUP BY track_id
), known AS (
    SELECT 'user' AS side, user_id AS id, user_id_index AS code FROM user_factors
    UNION ALL
    SELECT 'track', track_id, track_id_index FROM track_factors
)
SELECT side, id, code, false AS is_new FROM known
UNION ALL
SELECT side, id,
    (SELECT coalesce(max(code), -1) FROM known WHERE known.side = train_ids.side)
        + row_number() OVER (PARTITION BY side ORDER BY n_rows DESC, id),
    true
FROM train_ids ANTI JOIN known USING (side, id)
