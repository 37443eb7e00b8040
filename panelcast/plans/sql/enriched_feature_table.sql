-- uses: build_enriched_panel
SELECT series_key, obs_date, row_number() OVER (PARTITION BY series_key ORDER BY obs_date) AS complete_no,
       * EXCLUDE (series_key, obs_date, in_combined)
FROM (
    SELECT *, lag(co2_per_capita, 1) OVER w AS co2_lag_1, lag(co2_per_capita, 3) OVER w AS co2_lag_3,
           lag(co2_per_capita, 6) OVER w AS co2_lag_6, lag(co2_per_capita, 12) OVER w AS co2_lag_12
    FROM build_enriched_panel
    WINDOW w AS (PARTITION BY series_key ORDER BY obs_date)
)
WHERE COLUMNS(*) IS NOT NULL AND isfinite(gdp_per_capita)
