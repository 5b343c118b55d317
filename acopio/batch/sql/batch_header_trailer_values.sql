-- uses: layout_fields
WITH framing AS (
    SELECT *, CASE line_no WHEN min(line_no) OVER (PARTITION BY file_id) THEN 'Header'
                           WHEN max(line_no) OVER (PARTITION BY file_id) THEN 'Tail' END AS sheet
    FROM batch_lines
), cuts AS (
    SELECT file_id, sheet, name, trim(line_text[pos_ini:pos_fin], ' ' || chr(9)) AS core,
           starts_with(line_text, IF(sheet = 'Header', 'HD', 'TR')) AS genuine
    FROM framing JOIN layout_fields USING (sheet)
    WHERE status = 'ok'
)
SELECT file_id, CASE sheet WHEN 'Header' THEN 'header' ELSE 'trailer' END AS part, genuine, name,
       regexp_replace(nullif(core, ''), '^[\t-\r\x1C-\x20\x85\xA0]+|[\t-\r\x1C-\x20\x85\xA0]+$',
                      '', 'g') AS value
FROM cuts
