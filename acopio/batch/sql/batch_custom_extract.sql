-- uses: field_cuts
SELECT file_id, line_no, name, CASE WHEN core != '' THEN stripped END AS value
FROM field_cuts
WHERE sheet = 'Extract'
