-- uses: place_months, panel
SELECT series_key, min(obs_date) AS first_month, max(obs_date) AS last_month, count(*)::INTEGER AS n_months
FROM (
    SELECT series_key, obs_date,
           year(obs_date) * 12 + month(obs_date) - row_number() OVER (PARTITION BY series_key ORDER BY obs_date) AS run
    FROM place_months ANTI JOIN (SELECT * FROM panel WHERE co2_per_capita IS NOT NULL) USING (series_key, obs_date)
)
GROUP BY series_key, run
