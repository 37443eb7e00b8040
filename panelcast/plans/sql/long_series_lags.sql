-- uses: dated_reports
SELECT report_id, series_key, row_number() OVER w AS row_no, co2_per_capita,
       lag(co2_per_capita, 1) OVER w AS co2_lag_1, lag(co2_per_capita, 3) OVER w AS co2_lag_3,
       lag(co2_per_capita, 6) OVER w AS co2_lag_6, lag(co2_per_capita, 12) OVER w AS co2_lag_12
FROM dated_reports
WINDOW w AS (PARTITION BY series_key ORDER BY obs_date, received_at, report_id)
