-- uses: panel, nearest_records
SELECT series_key, obs_date, co2_per_capita, coalesce(amount, gdp_per_capita) * coalesce(factor, 1) AS gdp_per_capita,
       temp_avg, renewable_share, NOT coalesce(held_out, false) AS in_combined
FROM panel
LEFT JOIN places USING (series_key)
LEFT JOIN nearest_records USING (series_key, obs_date)
