-- uses: record_values
SELECT file_id, line_no, (count(*) - count(value))::INTEGER AS null_fields,
       string_agg(coalesce(value, ''), '|' ORDER BY field_no) AS joined
FROM record_values
GROUP BY file_id, line_no
