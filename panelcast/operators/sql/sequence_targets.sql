-- uses: lag_features, series_training_status
-- Every sequence's target and split, with what the simple forecasters read from its window.
SELECT series_key, seq_no, target_date, y, x, previous, seasonal, n_sequences,
       CASE WHEN seq_no <= n_fit THEN 'fit' WHEN seq_no <= n_train THEN 'validation' ELSE 'test' END AS split
FROM (
    SELECT series_key, complete_no - 12 AS seq_no, obs_date AS target_date, co2_per_capita AS y,
           lag(co2_lag_1) OVER w AS x, lag(co2_per_capita) OVER w AS previous,
           lag(co2_per_capita, 12) OVER w AS seasonal
    FROM lag_features
    WHERE complete_no IS NOT NULL
    WINDOW w AS (PARTITION BY series_key ORDER BY obs_date)
)
JOIN series_training_status USING (series_key)
WHERE seq_no > 0
