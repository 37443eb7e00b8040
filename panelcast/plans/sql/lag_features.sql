-- uses: panel
SELECT * EXCLUDE (is_complete),
       CASE WHEN is_complete THEN row_number() OVER (PARTITION BY series_key, is_complete ORDER BY obs_date) END
           AS complete_no
FROM (
    SELECT *, lag(co2_per_capita, 1) OVER w AS co2_lag_1, lag(co2_per_capita, 3) OVER w AS co2_lag_3,
           lag(co2_per_capita, 6) OVER w AS co2_lag_6, lag(co2_per_capita, 12) OVER w AS co2_lag_12,
           list_count([co2_per_capita, gdp_per_capita, temp_avg, renewable_share,
                       co2_lag_1, co2_lag_3, co2_lag_6, co2_lag_12]) = 8 AS is_complete
    FROM panel
    WINDOW w AS (PARTITION BY series_key ORDER BY obs_date)
)
