-- uses: judged_lines
SELECT file_id, line_no, file_name, series_key, obs_date, measures[1] AS co2_per_capita,
       measures[2] AS gdp_per_capita, measures[3] AS temp_avg, measures[4] AS renewable_share
FROM judged_lines
WHERE is_newest AND reason IS NULL
