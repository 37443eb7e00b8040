SELECT DISTINCT report_id, broken_rule
FROM (
    SELECT report_id, unnest([
        CASE WHEN country IS NULL OR country = '' THEN 'no_country'
             WHEN replace(lower(country), ' ', '_') NOT IN (SELECT series_key FROM places) THEN 'unknown_place' END,
        CASE WHEN obs_date IS NULL THEN 'no_date'
             WHEN day(obs_date + 1) <> 1 OR obs_date NOT BETWEEN '2000-01-31' AND '2023-11-30' THEN 'off_calendar' END,
        CASE WHEN (isfinite(co2_per_capita) AND isfinite(gdp_per_capita) AND isfinite(temp_avg)
                   AND isfinite(renewable_share)) IS NOT TRUE THEN 'missing_measure' END,
        CASE WHEN isfinite(co2_per_capita) AND co2_per_capita < 0 THEN 'negative_co2' END,
        CASE WHEN isfinite(renewable_share) AND renewable_share NOT BETWEEN 0 AND 1 THEN 'share_out_of_range' END
    ]) AS broken_rule
    FROM readings
)
WHERE broken_rule IS NOT NULL
