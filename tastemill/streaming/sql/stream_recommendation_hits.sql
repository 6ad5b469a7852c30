-- Plays of a listed track within 168 hours of the list being served.
WITH plays AS (
    SELECT DISTINCT * FROM play_log WHERE user_id IS NOT NULL AND track_id IS NOT NULL
), entries AS (
    SELECT list_id, user_id, recommender, served_at,
        generate_subscripts(recommendations, 1) AS pos, unnest(recommendations).track_id AS track_id
    FROM served_lists
)
SELECT list_id, play_id, recommender, track_id, min(pos)::INT AS pos
FROM entries JOIN plays USING (user_id, track_id)
WHERE played_at >= served_at AND epoch_us(played_at) - epoch_us(served_at) < 168 * 3600 * 1000000::BIGINT
GROUP BY list_id, play_id, recommender, track_id
