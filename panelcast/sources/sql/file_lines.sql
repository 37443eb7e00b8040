-- Every line of every write with its unquoted fields, which are null if a quote is left open.
SELECT file_id, file_name, written_at, is_newest, line_no::INTEGER AS line_no, line_text,
       CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",][^,]*|),)*') THEN [
           CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
           FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1)
       ] END AS fields
FROM (
    SELECT * EXCLUDE (texts), unnest(texts) AS line_text, generate_subscripts(texts, 1) AS line_no
    FROM (
        SELECT * EXCLUDE (csv_text), string_split(replace(csv_text, chr(13) || chr(10), chr(10)), chr(10)) AS texts,
               row_number() OVER (PARTITION BY file_name ORDER BY written_at DESC, file_id DESC) = 1 AS is_newest
        FROM panel_files
    )
)
