-- uses: lag_features
SELECT series_key, first_date, last_date, last_day((last_date + INTERVAL 1 MONTH)::DATE) AS forecast_date,
       (SELECT count(*) FROM lag_features AS later
        WHERE later.series_key = recent.series_key AND complete_no IS NULL AND obs_date > first_date) AS n_skipped,
       inputs
FROM (
    SELECT series_key, min(obs_date) AS first_date, max(obs_date) AS last_date,
           list([gdp_per_capita, temp_avg, renewable_share, co2_lag_1, co2_lag_3, co2_lag_6, co2_lag_12]
                ORDER BY obs_date) AS inputs
    FROM (SELECT * FROM lag_features QUALIFY complete_no > max(complete_no) OVER (PARTITION BY series_key) - 12)
    GROUP BY series_key
    HAVING count(*) = 12
) AS recent
