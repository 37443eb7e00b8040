SELECT country, series_key, count(DISTINCT report_id) AS n_reports, min(obs_date) AS first_date,
       max(obs_date) AS last_date, count(*) OVER (PARTITION BY series_key) AS n_spellings, min(arrival) = 1 AS is_first
FROM (
    SELECT *, replace(lower(country), ' ', '_') AS series_key,
           row_number() OVER (PARTITION BY series_key ORDER BY received_at, report_id) AS arrival
    FROM readings
    WHERE country <> ''
)
GROUP BY country, series_key
