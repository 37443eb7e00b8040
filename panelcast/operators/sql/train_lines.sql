-- uses: sequence_targets
-- Each series' least-squares line on the unscaled input.
SELECT series_key, count(*) AS n_train, CASE WHEN count(DISTINCT x) = 1 THEN 0 ELSE regr_slope(y, x) END AS slope,
       avg(y) - slope * avg(x) AS intercept
FROM sequence_targets
WHERE n_sequences >= 3 AND split <> 'test'
GROUP BY series_key
