-- uses: panel, load_panel_files
SELECT *, NULL::BIGINT AS file_id FROM panel ANTI JOIN load_panel_files USING (series_key)
UNION ALL
SELECT series_key, obs_date, co2_per_capita, gdp_per_capita, temp_avg, renewable_share, file_id
FROM load_panel_files JOIN (SELECT file_id, written_at FROM panel_files) USING (file_id)
QUALIFY rank() OVER (PARTITION BY series_key ORDER BY written_at DESC, file_id DESC) = 1
    AND row_number() OVER (PARTITION BY file_id, series_key, obs_date ORDER BY line_no DESC) = 1
