SELECT last_day(range::DATE) AS obs_date FROM range(DATE '2000-01-01', DATE '2023-12-01', INTERVAL 1 MONTH)
