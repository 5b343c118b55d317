-- uses: inner_lines, layout_fields
WITH body AS (
    SELECT * FROM layout_fields WHERE sheet = 'Body' AND status = 'ok'
), observed AS (
    SELECT char_pos, count(*) AS reaching,
           count(*) FILTER (NOT regexp_matches(symbol, '[\t-\r\x1C-\x20\x85\xA0]')) AS filled
    FROM (
        SELECT unnest(generate_series(1, length(line_text))) AS char_pos,
               unnest(regexp_extract_all(line_text, '(?s).')) AS symbol
        FROM inner_lines
    )
    GROUP BY char_pos
), positions AS (
    SELECT unnest(generate_series(1, greatest((SELECT max(pos_fin) FROM body),
                                              (SELECT max(char_pos) FROM observed)))) AS char_pos
)
SELECT char_pos::INTEGER AS char_pos, count(name) AS fields,
       coalesce(reaching, 0) AS lines_reaching, coalesce(filled, 0) AS lines_filled,
       CASE WHEN fields = 0 AND lines_filled > 0 THEN 'unread_data'
            WHEN fields > 1 THEN 'overlap'
            WHEN lines_filled = 0 THEN 'always_blank'
            ELSE 'ok' END AS finding
FROM positions
LEFT JOIN observed USING (char_pos)
LEFT JOIN body ON char_pos BETWEEN pos_ini AND pos_fin
GROUP BY char_pos, reaching, filled
