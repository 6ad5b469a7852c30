-- Mean metrics of each recommender's latest lists at four lengths.
WITH validation AS (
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
), cut AS (
    SELECT list_id, recommender, n_truth, unnest([1, 10, 100, 500]) AS k FROM latest JOIN truth_sizes USING (user_id)
), scores AS (
    SELECT recommender, k, count(pos) / k AS precision_at_k, count(DISTINCT track_id) / n_truth AS recall_at_k,
        coalesce(sum(1 / log2(pos + 1)), 0)
            / list_sum(list_transform(range(least(k, n_truth)), lambda i: 1 / log2(i + 2))) AS ndcg_at_k
    FROM cut LEFT JOIN hits ON hits.list_id = cut.list_id AND pos <= k
    GROUP BY cut.list_id, recommender, k, n_truth
)
SELECT recommender, k, count(*) AS n_users, avg(precision_at_k) AS mean_precision, avg(recall_at_k) AS mean_recall,
    avg((precision_at_k > 0)::INT) AS hit_rate, avg(ndcg_at_k) AS mean_ndcg
FROM scores GROUP BY recommender, k
