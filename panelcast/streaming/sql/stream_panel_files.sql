-- uses: judged_lines
SELECT writes.file_name, file_id, n_writes, count(line_no) - count(reason) AS n_good, count(reason) AS n_bad,
       max(obs_date) FILTER (reason IS NULL) AS last_date
FROM (
    SELECT file_name, first(file_id ORDER BY written_at DESC, file_id DESC) AS file_id, count(*) AS n_writes
    FROM panel_files
    GROUP BY file_name
) AS writes
LEFT JOIN judged_lines USING (file_id)
GROUP BY writes.file_name, file_id, n_writes
