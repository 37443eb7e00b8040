-- uses: indicator_response_audit, parsed_responses, response_records
SELECT indicator_code, record_no, response_id, make_date(year_no, 12, 31) AS year_end, amount
FROM (
    SELECT response_id, indicator_code
    FROM parsed_responses JOIN indicator_response_audit USING (response_id, indicator_code)
    WHERE verdict = 'ok'
    QUALIFY row_number() OVER (PARTITION BY indicator_code ORDER BY fetched_at DESC, response_id DESC) = 1
)
JOIN response_records USING (response_id)
