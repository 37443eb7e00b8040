-- uses: baseline_series, nearest_records
SELECT series_key, obs_date, co2_per_capita, coalesce(amount, gdp_per_capita) * coalesce(factor, 1) AS gdp_per_capita,
       temp_avg, renewable_share, NOT held_out AS in_combined
FROM baseline_series
JOIN places USING (series_key)
LEFT JOIN nearest_records USING (series_key, obs_date)
