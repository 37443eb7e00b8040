-- uses: parsed_responses, response_records
SELECT response_id, indicator_code,
       CASE WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
            WHEN doc IS NULL OR json_type(doc) <> 'ARRAY' OR json_array_length(doc) < 2 THEN 'bad_body'
            WHEN n IS NULL THEN 'no_records'
            WHEN NOT all_valid THEN 'bad_record'
            ELSE 'ok' END AS verdict,
       CASE WHEN verdict = 'ok' THEN n::INTEGER END AS n_records,
       CASE WHEN verdict = 'ok' THEN (n - n_amounts)::INTEGER END AS n_null,
       CASE WHEN verdict = 'ok' THEN n_distinct::INTEGER END AS n_years,
       is_newest
FROM parsed_responses
LEFT JOIN (
    SELECT response_id, count(*) AS n, count(amount) AS n_amounts, count(DISTINCT year_no) AS n_distinct,
           bool_and(is_valid) AS all_valid
    FROM response_records
    GROUP BY response_id
) USING (response_id)
