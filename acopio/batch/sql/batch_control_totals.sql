WITH files AS (
    SELECT file_id, count(*) FILTER (line_text LIKE 'DT%') AS detail_count,
           sum(try_cast(regexp_extract(line_text, '(?s)^DT.{51}([+-][0-9]{13})', 1) AS BIGINT))
               AS cents,
           arg_min(line_text, line_no) AS opening,
           arg_max(line_text, line_no) FILTER (trim(line_text, ' ') != '') AS closing
    FROM batch_lines
    GROUP BY file_id
)
SELECT file_id, detail_count, coalesce(cents, 0)::BIGINT AS detail_cents,
       try_cast(regexp_extract(closing, '^TR([0-9]{9})([+-][0-9]{17})', 1) AS BIGINT) AS stated_count,
       try_cast(regexp_extract(closing, '^TR([0-9]{9})([+-][0-9]{17})', 2) AS BIGINT) AS stated_cents,
       CASE WHEN opening NOT LIKE 'HD%' THEN 'no_header'
            WHEN stated_count IS NULL THEN 'no_trailer'
            WHEN stated_count != detail_count THEN 'count_differs'
            WHEN stated_cents != detail_cents THEN 'amount_differs'
            ELSE 'balanced' END AS status
FROM files
