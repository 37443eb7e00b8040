-- uses: judged_lines
SELECT obs_date, country, measures[1] AS co2_per_capita, measures[2] AS gdp_per_capita, measures[3] AS temp_avg,
       measures[4] AS renewable_share
FROM judged_lines
WHERE is_newest AND reason IS NULL
  AND file_name IN (SELECT series_key || '_timeseries.csv' FROM places WHERE NOT held_out)
