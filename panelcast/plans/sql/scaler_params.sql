-- uses: feature_values
SELECT series_key, feature, count(*) AS n_rows,
       CASE WHEN count(DISTINCT value) = 1 THEN min(value) ELSE avg(value) END AS mean,
       CASE WHEN count(DISTINCT value) = 1 THEN 1 ELSE stddev_pop(value) END AS scale
FROM feature_values
GROUP BY series_key, feature
