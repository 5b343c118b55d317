WITH contents AS (
    SELECT file_id, file_name, list(line_text ORDER BY line_no) AS content
    FROM batch_lines JOIN batch_files USING (file_id)
    GROUP BY file_id, file_name
)
SELECT file_id, first_value(file_id) OVER copies AS original_file_id,
       file_name = first_value(file_name) OVER copies AS same_name, len(content) AS line_count
FROM contents
WINDOW copies AS (PARTITION BY content ORDER BY file_id)
QUALIFY file_id != original_file_id
