-- Every distinct report that has a date and a name.
SELECT DISTINCT report_id, replace(lower(country), ' ', '_') AS series_key, obs_date, received_at,
       CASE WHEN isfinite(co2_per_capita) THEN co2_per_capita END AS co2_per_capita,
       CASE WHEN isfinite(gdp_per_capita) THEN gdp_per_capita END AS gdp_per_capita,
       CASE WHEN isfinite(temp_avg) THEN temp_avg END AS temp_avg,
       CASE WHEN isfinite(renewable_share) THEN renewable_share END AS renewable_share
FROM readings
WHERE obs_date IS NOT NULL AND country <> ''
