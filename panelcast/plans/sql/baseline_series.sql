-- uses: place_months
SELECT series_key, obs_date,
       CASE WHEN co2 < co2_floor THEN co2_floor ELSE co2 END AS co2_per_capita,
       gdp_start + gdp_trend * t AS gdp_per_capita,
       temp_start + temp_trend * t AS temp_avg,
       CASE WHEN share < 0 THEN 0 WHEN share > 1 THEN 1 ELSE share END AS renewable_share
FROM (
    SELECT *, year(obs_date) - 2000 AS t, share_start + share_trend * t AS share,
           coalesce(base_co2, 5) + co2_trend * t + co2_swing * sin(2 * pi() * month(obs_date) / 12) AS co2
    FROM place_months LEFT JOIN baseline_profiles USING (profile_name)
)
