-- uses: inner_lines
WITH typed AS (
    SELECT file_id, line_no,
           nullif(trim(line_text[10:23], ' '), '') AS txn_ref,
           CASE WHEN regexp_full_match(line_text[24:37], '[0-9]{14}') AND line_text[24:27] != '0000'
                THEN try_strptime(line_text[24:37], '%Y%m%d%H%M%S') END AS txn_time,
           nullif(trim(line_text[38:39], ' '), '') AS kind,
           nullif(trim(line_text[40:53], ' '), '') AS parent_ref,
           try_cast(regexp_extract(line_text[54:67], '[+-][0-9]{13}') AS BIGINT) AS cents,
           nullif(trim(line_text[68:70], ' '), '') AS currency,
           nullif(trim(line_text[71:72], ' '), '') AS response,
           nullif(trim(line_text[73:88], ' '), '') AS card,
           nullif(trim(line_text[89:98], ' '), '') AS merchant,
           try_cast(regexp_extract(line_text[135:149], '[0-9]{15}') AS BIGINT) AS id_venta
    FROM inner_lines
    WHERE line_text LIKE 'DT%'
)
SELECT file_id, line_no,
       CASE WHEN txn_ref IS NULL THEN 'no_ref' WHEN txn_time IS NULL THEN 'bad_time'
            WHEN cents IS NULL THEN 'bad_amount' ELSE 'ok' END AS status,
       * EXCLUDE (file_id, line_no)
FROM typed
