-- Mean metrics of each recommender's latest lists by the length of the user's history.
WITH train AS (
    SELECT user_id, track_id, count FROM plays_train
    WHERE user_id IS NOT NULL AND track_id IS NOT NULL AND count IS NOT NULL
), validation AS (
    SELECT user_id, track_id, count FROM plays_validation
    WHERE user_id IS NOT NULL AND track_id IS NOT NULL AND count IS NOT NULL
), truth AS (
    SELECT DISTINCT user_id, track_id FROM validation
), truth_sizes AS (
    SELECT user_id, count(*) AS n_truth FROM truth GROUP BY user_id
), latest AS (
    SELECT * FROM served_lists WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, recommender ORDER BY served_at DESC, list_id DESC) = 1
), entries AS (
    SELECT list_id, user_id,
        generate_subscripts(recommendations, 1) AS pos, unnest(recommendations).track_id AS track_id
    FROM latest
), hits AS (
    SELECT *, row_number() OVER (PARTITION BY list_id ORDER BY pos) AS nth
    FROM entries JOIN truth USING (user_id, track_id)
), scores AS (
    SELECT recommender, latest.user_id, n_truth, count(pos) AS n_hits,
        coalesce(sum(nth / pos), 0) / n_truth AS ap,
        count(pos) FILTER (pos <= 500) / 500 AS precision_at_k,
        coalesce(sum(1 / log2(pos + 1)) FILTER (pos <= 500), 0)
            / list_sum(list_transform(range(least(500, n_truth)), lambda i: 1 / log2(i + 2))) AS ndcg_at_k
    FROM latest JOIN truth_sizes USING (user_id) LEFT JOIN hits USING (list_id)
    GROUP BY recommender, latest.user_id, n_truth
), histories AS (
    SELECT user_id, count(DISTINCT track_id) AS n_tracks FROM train GROUP BY user_id
)
SELECT recommender,
    CASE WHEN n_tracks IS NULL THEN 'cold' WHEN n_tracks < 20 THEN 'light'
        WHEN n_tracks < 100 THEN 'medium' ELSE 'heavy' END AS segment,
    count(*) AS n_users, avg(ap) AS mean_ap, avg(ndcg_at_k) AS mean_ndcg
FROM scores LEFT JOIN histories USING (user_id) GROUP BY recommender, segment
