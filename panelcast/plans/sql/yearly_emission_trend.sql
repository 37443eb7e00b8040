-- uses: panel
SELECT *, obs_year - min(obs_year) OVER w AS years_elapsed,
       mean_co2 - min(mean_co2) OVER (w ORDER BY obs_year RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING) AS change_on_year,
       mean_co2 - arg_min(mean_co2, obs_year) OVER w AS change_since_start
FROM (
    SELECT series_key, year(obs_date)::INTEGER AS obs_year, count(*) AS n_rows, avg(co2_per_capita) AS mean_co2
    FROM panel
    WHERE co2_per_capita IS NOT NULL
    GROUP BY series_key, obs_year
)
WINDOW w AS (PARTITION BY series_key)
