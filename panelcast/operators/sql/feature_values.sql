-- uses: lag_features
-- One row per complete row and feature.
SELECT series_key, obs_date, complete_no, n_complete, feature, value
FROM (SELECT *, count(*) OVER (PARTITION BY series_key) AS n_complete FROM lag_features WHERE complete_no IS NOT NULL)
UNPIVOT (value FOR feature IN (gdp_per_capita, temp_avg, renewable_share, co2_lag_1, co2_lag_3, co2_lag_6, co2_lag_12))
