-- The bias model's validation error under twelve settings.
WITH train AS (
    SELECT user_id, track_id, count FROM plays_train
    WHERE user_id IS NOT NULL AND track_id IS NOT NULL AND count IS NOT NULL
), validation AS (
    SELECT user_id, track_id, count FROM plays_validation
    WHERE user_id IS NOT NULL AND track_id IS NOT NULL AND count IS NOT NULL
), overall AS (
    SELECT avg(count) AS mean FROM train
), settings AS (
    SELECT row_number() OVER (ORDER BY use_tracks, use_users, damping) AS setting, *
    FROM (VALUES (true), (false)) tracks (use_tracks), (VALUES (true), (false)) users (use_users),
        (VALUES (0), (5), (25)) dampings (damping), overall
), track_biases AS (
    SELECT setting, track_id, if(use_tracks, sum(count - mean) / (count(*) + damping), 0) AS track_bias
    FROM settings, train GROUP BY setting, use_tracks, damping, track_id
), user_biases AS (
    SELECT setting, user_id, if(use_users, sum(count - mean - track_bias) / (count(*) + damping), 0) AS user_bias
    FROM train JOIN track_biases USING (track_id) JOIN settings USING (setting)
    GROUP BY setting, use_users, damping, user_id
), user_errors AS (
    SELECT setting, count(*) AS n_rows,
        sum(pow(count - mean - coalesce(track_bias, 0) - coalesce(user_bias, 0), 2)) AS squared_error
    FROM (FROM settings, validation)
    LEFT JOIN track_biases USING (setting, track_id) LEFT JOIN user_biases USING (setting, user_id)
    GROUP BY setting, user_id
)
SELECT use_tracks, use_users, damping, sqrt(sum(squared_error) / sum(n_rows)) AS rmse,
    avg(sqrt(squared_error / n_rows)) AS mean_user_rmse
FROM settings LEFT JOIN user_errors USING (setting) GROUP BY use_tracks, use_users, damping
