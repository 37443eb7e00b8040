-- uses: feature_values, scaler_params
SELECT trained.*, (overall.mean - trained.mean) / trained.scale AS mean_shift
FROM (
    SELECT series_key, feature, count(*) AS n_rows, avg(value) AS mean,
           CASE WHEN count(DISTINCT value) = 1 THEN 1 ELSE stddev_pop(value) END AS scale
    FROM feature_values
    WHERE floor(0.8 * (n_complete - 12)) >= 1 AND complete_no <= floor(0.8 * (n_complete - 12)) + 11
    GROUP BY series_key, feature
) AS trained
JOIN scaler_params AS overall USING (series_key, feature)
