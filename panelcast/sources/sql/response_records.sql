-- uses: parsed_responses
SELECT response_id, record_no::INTEGER AS record_no,
       try_cast((record ->> 'date') AS INTEGER) AS year_no, try_cast((record ->> 'value') AS DOUBLE) AS amount,
       coalesce(json_type(record) = 'OBJECT'
                AND json_type(record, '$.date') IN ('VARCHAR', 'BIGINT', 'UBIGINT')
                AND regexp_full_match((record ->> 'date'), '[1-9][0-9]{3}')
                AND json_type(record, '$.value') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'), false) AS is_valid
FROM (
    SELECT response_id, unnest(items) AS record, generate_subscripts(items, 1) AS record_no
    FROM (SELECT response_id, json_extract(doc, '$[1][*]') AS items FROM parsed_responses)
)
