-- uses: panel
SELECT series_key, row_number() OVER (w ORDER BY obs_date DESC)::INTEGER AS recency, * EXCLUDE (series_key),
       min(year(obs_date)::INTEGER) OVER w AS first_year, max(year(obs_date)::INTEGER) OVER w AS last_year,
       count(*) OVER w AS n_rows
FROM panel
WINDOW w AS (PARTITION BY series_key)
QUALIFY recency <= 5
