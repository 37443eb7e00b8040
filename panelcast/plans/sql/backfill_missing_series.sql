-- uses: place_months
SELECT series_key, obs_date, 5 + 0.01 * t AS co2_per_capita, 18000 + 350 * t AS gdp_per_capita,
       8 + 0.03 * t AS temp_avg, 0.08 + 0.01 * t AS renewable_share
FROM (SELECT series_key, obs_date, (year(obs_date) - 2000)::DOUBLE AS t FROM place_months)
ANTI JOIN (SELECT replace(lower(country), ' ', '_') AS series_key FROM readings WHERE obs_date IS NOT NULL)
USING (series_key)
