-- Every distinct response with its body as JSON, or null where the body is none.
SELECT response_id, indicator_code, fetched_at, http_status, CASE WHEN json_valid(body) THEN body::JSON END AS doc,
       row_number() OVER (PARTITION BY indicator_code ORDER BY fetched_at DESC, response_id DESC) = 1 AS is_newest
FROM (SELECT DISTINCT * FROM indicator_responses)
