-- uses: nearest_records
SELECT report_id, indicator_code, year_end, record_no, amount, (year_end - obs_date)::INTEGER AS gap_days
FROM (SELECT DISTINCT report_id, replace(lower(country), ' ', '_') AS series_key, obs_date FROM readings)
LEFT JOIN places USING (series_key)
LEFT JOIN nearest_records USING (series_key, obs_date)
