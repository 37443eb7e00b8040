-- uses: dated_reports, nearest_records
SELECT report_id, series_key, obs_date, coalesce(amount, gdp_per_capita) * coalesce(factor, 1) AS gdp_per_capita,
       amount IS NOT NULL AS from_indicator
FROM dated_reports LEFT JOIN nearest_records USING (series_key, obs_date)
