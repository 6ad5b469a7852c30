-- Top-500 metrics of three charts, with and without played tracks.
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
), charts AS (
    SELECT 'popularity' AS chart, track_id, count(*)::DOUBLE AS score FROM train GROUP BY track_id
    UNION ALL
    SELECT 'plays', track_id, sum(count) FROM train GROUP BY track_id
    UNION ALL
    SELECT 'bias', track_id, sum(count)::DOUBLE / count(*) FROM train GROUP BY track_id
), variants AS (
    SELECT baseline, unnest([true, false]) AS exclude_seen
    FROM (VALUES ('popularity'), ('plays'), ('bias')) baselines (baseline)
), served AS (
    SELECT * FROM variants, truth_sizes
), entries AS (
    SELECT baseline, exclude_seen, user_id, track_id,
        row_number() OVER (PARTITION BY baseline, exclude_seen, user_id ORDER BY score DESC, track_id) AS pos
    FROM served JOIN charts ON chart = baseline
    WHERE NOT exclude_seen
        OR NOT EXISTS (FROM train WHERE train.user_id = served.user_id AND train.track_id = charts.track_id)
    QUALIFY pos <= 500
), hits AS (
    SELECT *, row_number() OVER (PARTITION BY baseline, exclude_seen, user_id ORDER BY pos) AS nth
    FROM entries JOIN truth USING (user_id, track_id)
), scores AS (
    SELECT baseline, exclude_seen, user_id, n_truth, count(pos) AS n_hits,
        coalesce(sum(nth / pos), 0) / n_truth AS ap,
        count(pos) FILTER (pos <= 500) / 500 AS precision_at_k,
        coalesce(sum(1 / log2(pos + 1)) FILTER (pos <= 500), 0)
            / list_sum(list_transform(range(least(500, n_truth)), lambda i: 1 / log2(i + 2))) AS ndcg_at_k
    FROM served LEFT JOIN hits USING (baseline, exclude_seen, user_id)
    GROUP BY baseline, exclude_seen, user_id, n_truth
)
SELECT baseline, exclude_seen, count(user_id) AS n_users,
    avg(ap) AS mean_ap, avg(precision_at_k) AS mean_precision, avg(ndcg_at_k) AS mean_ndcg
FROM variants LEFT JOIN scores USING (baseline, exclude_seen) GROUP BY baseline, exclude_seen
