-- uses: baseline_series, panel
SELECT series_key, obs_date,
       coalesce(p.co2_per_capita, b.co2_per_capita) AS co2_per_capita,
       coalesce(p.gdp_per_capita, b.gdp_per_capita) AS gdp_per_capita,
       coalesce(p.temp_avg, b.temp_avg) AS temp_avg,
       coalesce(p.renewable_share, b.renewable_share) AS renewable_share,
       CASE WHEN b.temp_avg IS NULL THEN 0
            ELSE 4 - list_count([p.co2_per_capita, p.gdp_per_capita, p.temp_avg, p.renewable_share])
       END::INTEGER AS n_filled
FROM baseline_series AS b LEFT JOIN panel AS p USING (series_key, obs_date)
