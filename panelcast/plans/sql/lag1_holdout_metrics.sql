-- uses: sequence_targets, train_lines
SELECT series_key, count(*) AS n_test, avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse,
       100 * avg(abs(error / (y + 1e-9))) AS mape
FROM (
    SELECT series_key, y, y - intercept - slope * x AS error
    FROM sequence_targets JOIN train_lines USING (series_key)
    WHERE split = 'test'
)
GROUP BY series_key
