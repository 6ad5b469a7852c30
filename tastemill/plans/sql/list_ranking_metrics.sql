-- Average precision, precision and NDCG of every list served to a validation user.
WITH validation AS (
    SELECT user_id, track_id, count FROM plays_validation
    WHERE user_id IS NOT NULL AND track_id IS NOT NULL AND count IS NOT NULL
), truth AS (
    SELECT DISTINCT user_id, track_id FROM validation
), truth_sizes AS (
    SELECT user_id, count(*) AS n_truth FROM truth GROUP BY user_id
), entries AS (
    SELECT list_id, user_id,
        generate_subscripts(recommendations, 1) AS pos, unnest(recommendations).track_id AS track_id
    FROM served_lists
), hits AS (
    SELECT *, row_number() OVER (PARTITION BY list_id ORDER BY pos) AS nth
    FROM entries JOIN truth USING (user_id, track_id)
), scores AS (
    SELECT list_id, n_truth, count(pos) AS n_hits,
        coalesce(sum(nth / pos), 0) / n_truth AS ap,
        count(pos) FILTER (pos <= 500) / 500 AS precision_at_k,
        coalesce(sum(1 / log2(pos + 1)) FILTER (pos <= 500), 0)
            / list_sum(list_transform(range(least(500, n_truth)), lambda i: 1 / log2(i + 2))) AS ndcg_at_k
    FROM served_lists JOIN truth_sizes USING (user_id) LEFT JOIN hits USING (list_id)
    GROUP BY list_id, n_truth
)
SELECT * FROM scores
