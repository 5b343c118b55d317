-- uses: inner_lines, layout_fields
-- Every field of every sheet, cut from the lines in which that sheet finds anything.
WITH cuts AS (
    SELECT sheet, file_id, line_no, field_no, name, pos_ini, pos_fin,
           trim(substring(line_text, pos_ini, pos_fin - pos_ini + 1), ' ' || chr(9)) AS core
    FROM inner_lines JOIN layout_fields ON status = 'ok'
)
SELECT *, regexp_replace(core, '^[\t-\r\x1C-\x20\x85\xA0]+|[\t-\r\x1C-\x20\x85\xA0]+$', '', 'g')
              AS stripped
FROM cuts
QUALIFY bool_or(stripped != '') OVER (PARTITION BY sheet, file_id, line_no)
