-- uses: panel, nearest_records
SELECT series_key, count(factor) > 0 AS has_indicator, count(amount) AS n_indicator,
       count(amount) FILTER (year_end > obs_date) AS n_ahead,
       count(gdp_per_capita) FILTER (amount IS NULL) AS n_own,
       count(*) FILTER (amount IS NULL AND gdp_per_capita IS NULL) AS n_none
FROM panel LEFT JOIN nearest_records USING (series_key, obs_date)
GROUP BY series_key
