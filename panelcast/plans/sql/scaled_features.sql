-- uses: feature_values, scaler_params, panel
SELECT series_key, obs_date, y,
       min(z) FILTER (feature = 'gdp_per_capita') AS gdp_per_capita,
       min(z) FILTER (feature = 'temp_avg') AS temp_avg,
       min(z) FILTER (feature = 'renewable_share') AS renewable_share,
       min(z) FILTER (feature = 'co2_lag_1') AS co2_lag_1, min(z) FILTER (feature = 'co2_lag_3') AS co2_lag_3,
       min(z) FILTER (feature = 'co2_lag_6') AS co2_lag_6, min(z) FILTER (feature = 'co2_lag_12') AS co2_lag_12
FROM (
    SELECT series_key, obs_date, co2_per_capita AS y, feature, (value - mean) / scale AS z
    FROM feature_values JOIN scaler_params USING (series_key, feature) JOIN panel USING (series_key, obs_date)
)
GROUP BY series_key, obs_date, y
