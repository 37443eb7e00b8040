-- uses: dated_reports
SELECT series_key, obs_date, report_id, co2_per_capita, gdp_per_capita, temp_avg, renewable_share,
       count(*) OVER (PARTITION BY series_key, obs_date) AS n_reports
FROM dated_reports
QUALIFY row_number() OVER (PARTITION BY series_key, obs_date ORDER BY received_at DESC, report_id DESC) = 1
