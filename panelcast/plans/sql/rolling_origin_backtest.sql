-- uses: sequence_targets
SELECT series_key, test_year::INTEGER AS test_year, n_train, count(*) AS n_test,
       avg(abs(y - intercept - slope * x)) AS mae, sqrt(avg((y - intercept - slope * x) ^ 2)) AS rmse
FROM (
    SELECT series_key, test_year, count(*) AS n_train,
           CASE WHEN min(x) = max(x) THEN 0 ELSE regr_slope(y, x) END AS slope, avg(y) - slope * avg(x) AS intercept
    FROM (SELECT DISTINCT series_key, year(target_date) AS test_year FROM sequence_targets)
    JOIN sequence_targets USING (series_key)
    WHERE year(target_date) < test_year
    GROUP BY series_key, test_year
    HAVING count(*) >= 24
)
JOIN (SELECT *, year(target_date) AS test_year FROM sequence_targets) USING (series_key, test_year)
GROUP BY series_key, test_year, n_train
