-- uses: feature_values, resolve_saved_models
SELECT series_key, feature, scaler_id, avg((value - mean) / scale) AS mean_z,
       max(abs((value - mean) / scale)) AS max_abs_z
FROM feature_values
JOIN (
    SELECT series_key, scaler_id, unnest(means) AS mean, unnest(scales) AS scale,
           unnest(['gdp_per_capita', 'temp_avg', 'renewable_share',
                   'co2_lag_1', 'co2_lag_3', 'co2_lag_6', 'co2_lag_12']) AS feature
    FROM saved_scalers
    WHERE scaler_id IN (SELECT scaler_id FROM resolve_saved_models WHERE status = 'ok')
) USING (series_key, feature)
WHERE complete_no > n_complete - 12
GROUP BY series_key, feature, scaler_id
HAVING count(*) = 12
