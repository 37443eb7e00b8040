-- uses: sequence_targets
SELECT series_key, learner, count(*) AS n_test, avg(abs(y - yhat)) AS mae, sqrt(avg((y - yhat) ^ 2)) AS rmse,
       100 * avg(abs((y - yhat) / (y + 1e-9))) AS mape
FROM (
    SELECT *, avg(y) FILTER (split <> 'test') OVER (PARTITION BY series_key) AS train_mean
    FROM sequence_targets
    WHERE n_sequences >= 3
)
UNPIVOT (yhat FOR learner IN (previous, seasonal, train_mean))
WHERE split = 'test'
GROUP BY series_key, learner
