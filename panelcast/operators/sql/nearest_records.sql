-- uses: dated_reports, place_months, decode_indicator_responses
-- For every date that a place with an indicator reports or is expected on: its factor and the nearest record.
SELECT series_key, obs_date, coalesce(gdp_factor, 1) AS factor, year_end, record_no, amount
FROM (SELECT series_key, obs_date FROM dated_reports UNION SELECT series_key, obs_date FROM place_months)
JOIN places USING (series_key)
LEFT JOIN decode_indicator_responses AS yearly
       ON yearly.indicator_code = places.indicator_code AND abs(year_end - obs_date) <= 400
WHERE places.indicator_code IN (SELECT indicator_code FROM decode_indicator_responses)
QUALIFY row_number() OVER (
    PARTITION BY series_key, obs_date
    ORDER BY abs(year_end - obs_date), year_end, CASE WHEN year_end <= obs_date THEN -record_no ELSE record_no END
) = 1
