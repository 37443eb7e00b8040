-- uses: sequence_targets, scaled_features
SELECT series_key, seq_no, target_date, split, y, inputs
FROM sequence_targets
JOIN (
    SELECT series_key, obs_date AS target_date,
           list([gdp_per_capita, temp_avg, renewable_share, co2_lag_1, co2_lag_3, co2_lag_6, co2_lag_12])
               OVER (PARTITION BY series_key ORDER BY obs_date ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING) AS inputs
    FROM scaled_features
) USING (series_key, target_date)
