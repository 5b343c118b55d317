-- uses: batch_parse_records
SELECT file_name, line_no, file_id, joined
FROM (SELECT file_name, max(file_id) AS file_id FROM batch_files GROUP BY file_name)
JOIN batch_parse_records USING (file_id)
