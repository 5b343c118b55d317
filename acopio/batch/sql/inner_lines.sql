SELECT * FROM batch_lines
QUALIFY line_no > min(line_no) OVER (PARTITION BY file_id)
    AND line_no < max(line_no) OVER (PARTITION BY file_id)
