-- uses: file_lines
SELECT * EXCLUDE (fits, day_text, numbers),
       CASE WHEN regexp_full_match(day_text, '\d{4}-\d\d-\d\d') AND day_text NOT LIKE '0000%'
            THEN try_cast(day_text AS DATE) END AS obs_date,
       CASE WHEN fits IS NOT TRUE THEN 'field_count'
            WHEN obs_date IS NULL THEN 'bad_date'
            WHEN country IS NULL OR country = '' THEN 'no_country'
            WHEN list_bool_or([
                NOT regexp_full_match(number, '|NaN|[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') FOR number IN numbers
            ]) THEN 'bad_number' END AS reason,
       replace(lower(country), ' ', '_') AS series_key,
       [CASE WHEN isfinite(try_cast(number AS DOUBLE)) THEN try_cast(number AS DOUBLE) END FOR number IN numbers]
           AS measures
FROM (
    SELECT line.* EXCLUDE (fields), len(line.fields) = len(head.fields) AS fits,
           line.fields[list_position(head.fields, 'date')] AS day_text,
           line.fields[list_position(head.fields, 'country')] AS country,
           [line.fields[list_position(head.fields, name)]
            FOR name IN ['co2_per_capita', 'gdp_per_capita', 'temp_avg', 'renewable_share']] AS numbers
    FROM file_lines AS line JOIN file_lines AS head ON head.file_id = line.file_id AND head.line_no = 1
    WHERE line.line_no > 1 AND line.line_text <> ''
)
