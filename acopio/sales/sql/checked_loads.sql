-- Each incoming row once, typed and judged.
WITH stripped AS (
    SELECT DISTINCT load_id, row_no, sent_at, id_cliente, id_producto,
           nullif(trim(fecha, ' '), '') AS day_text, nullif(trim(cantidad, ' '), '') AS units_text
    FROM ventas_carga
), typed AS (
    SELECT *,
           CASE WHEN regexp_full_match(day_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND day_text > '0001'
                THEN try_cast(day_text AS DATE) END AS fecha,
           CASE WHEN regexp_full_match(units_text, '[+-]?[0-9]+')
                THEN try_cast(units_text AS BIGINT) END AS cantidad
    FROM stripped
)
SELECT *, CASE WHEN day_text IS NOT NULL AND fecha IS NULL THEN 'bad_date'
               WHEN units_text IS NOT NULL AND cantidad IS NULL THEN 'bad_quantity'
               ELSE 'accepted' END AS status
FROM typed
