-- uses: record_values
WITH positions AS (
    SELECT unnest(generate_series(1, max(pos_fin))) AS char_pos
    FROM layout_fields
    WHERE sheet = 'Body' AND status = 'ok'
), owners AS (
    SELECT char_pos, max(field_no) AS shown
    FROM positions
    LEFT JOIN layout_fields ON sheet = 'Body' AND char_pos BETWEEN pos_ini AND pos_fin
    GROUP BY char_pos
), body AS (
    SELECT file_id, line_no,
           string_agg(CASE WHEN shown IS NULL THEN ' '
                           ELSE rpad(substring(coalesce(value, ''), char_pos - pos_ini + 1, 1), 1, ' ')
                      END, '' ORDER BY char_pos) AS text
    FROM owners JOIN record_values ON field_no = coalesce(shown, 1)
    GROUP BY file_id, line_no
), totals AS (
    SELECT file_id, count(*) AS n, max(length(text))::INTEGER AS width,
           count(*) FILTER (text LIKE 'DT%') AS details,
           coalesce(sum(try_cast(regexp_extract(text, '(?s)^DT.{51}([+-][0-9]{13})', 1) AS BIGINT)),
                    0)::BIGINT AS cents
    FROM body
    GROUP BY file_id
)
SELECT file_id, 1 + row_number() OVER (PARTITION BY file_id ORDER BY line_no) AS line_no,
       regexp_replace(text, '[\r\n]|[^\x00-\xFF]', '?', 'g') AS line_text
FROM body
UNION ALL
SELECT file_id, 1, rpad('HD', greatest(width, 2), ' ') FROM totals
UNION ALL
SELECT file_id, n + 2, rpad(printf('TR%09d%+018d', details, cents), greatest(width, 29), ' ')
FROM totals
