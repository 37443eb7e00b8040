-- uses: indicator_response_audit, response_records
SELECT indicator_code, record_no, make_date(year_no, 12, 31) AS year_end, amount
FROM indicator_response_audit JOIN response_records USING (response_id)
WHERE is_newest AND verdict = 'ok'
