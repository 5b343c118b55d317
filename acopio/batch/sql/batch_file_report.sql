-- uses: record_values
WITH counted AS (
    SELECT file_id, count(*) AS line_count, count(is_record) AS records,
           count(is_record) FILTER (length(line_text) < 680) AS short_records,
           count(is_record) FILTER (length(line_text) > 680) AS long_records,
           count(is_record) FILTER (line_text NOT LIKE 'DT%') AS stray_records
    FROM batch_lines
    LEFT JOIN (SELECT DISTINCT file_id, line_no, true AS is_record FROM record_values)
        USING (file_id, line_no)
    GROUP BY file_id
)
SELECT file_id, file_name, coalesce(line_count, 0) AS line_count, coalesce(records, 0) AS records,
       coalesce(greatest(line_count - 2, 0) - records, 0) AS blank_lines,
       coalesce(short_records, 0) AS short_records, coalesce(long_records, 0) AS long_records,
       coalesce(stray_records, 0) AS stray_records
FROM batch_files LEFT JOIN counted USING (file_id)
