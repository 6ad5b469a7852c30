-- The flaws of every served list.
WITH train AS (
    SELECT user_id, track_id, count FROM plays_train
    WHERE user_id IS NOT NULL AND track_id IS NOT NULL AND count IS NOT NULL
), entries AS (
    SELECT list_id, user_id, generate_subscripts(recommendations, 1) AS pos,
        unnest(recommendations).track_id AS track_id, nullif(unnest(recommendations).rating, 'NaN'::FLOAT) AS rating
    FROM served_lists
), marked AS (
    SELECT list_id, pos, track_id, track_id NOT IN (SELECT track_id FROM train) AS is_unknown,
        EXISTS (FROM train WHERE train.user_id = entries.user_id AND train.track_id = entries.track_id) AS is_played,
        rating > min(rating) OVER (PARTITION BY list_id ORDER BY pos) AS rises
    FROM entries
)
SELECT list_id, count(pos) AS n_entries, count(pos) - count(track_id) AS n_null,
    count(track_id) - count(DISTINCT track_id) AS n_repeats, count(track_id) FILTER (is_unknown) AS n_unknown,
    count(track_id) FILTER (is_played) AS n_played, count(*) FILTER (rises) = 0 AS in_order
FROM served_lists LEFT JOIN marked USING (list_id) GROUP BY list_id
