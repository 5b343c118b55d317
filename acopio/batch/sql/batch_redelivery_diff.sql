-- uses: inner_lines
SELECT d.file_id, line_text, previous_file_id,
       count(*) FILTER (l.file_id = previous_file_id) AS copies_before,
       count(*) FILTER (l.file_id = d.file_id) AS copies_now
FROM (
    SELECT file_id, lag(file_id) OVER (PARTITION BY file_name ORDER BY file_id) AS previous_file_id
    FROM batch_files
    QUALIFY previous_file_id IS NOT NULL
) d
JOIN inner_lines l ON l.file_id IN (d.file_id, previous_file_id)
GROUP BY d.file_id, line_text, previous_file_id
HAVING copies_before != copies_now
