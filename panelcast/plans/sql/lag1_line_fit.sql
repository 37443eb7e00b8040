-- uses: training_sequences, series_training_status
SELECT series_key, count(*) AS n_train, CASE WHEN count(DISTINCT x) = 1 THEN 0 ELSE regr_slope(y, x) END AS slope,
       avg(y) - slope * avg(x) AS intercept
FROM (SELECT series_key, y, inputs[12][4] AS x FROM training_sequences WHERE split <> 'test')
WHERE series_key IN (SELECT series_key FROM series_training_status WHERE n_sequences >= 3)
GROUP BY series_key
