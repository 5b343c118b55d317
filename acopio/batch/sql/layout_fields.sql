WITH described AS (
    SELECT sheet, row_no, 'campo_' || elm AS name, pos_ini, pos_fin,
           pos_ini >= 1 AND pos_fin >= pos_ini AS usable
    FROM layout_rows
    WHERE row_no >= 3 AND elm IS NOT NULL AND pos_ini IS NOT NULL AND pos_fin IS NOT NULL
      AND coalesce(formato, '') NOT IN ('Grupo', 'GROUP', 'GRP')
), judged AS (
    SELECT * EXCLUDE usable,
           CASE WHEN NOT usable THEN 'bad_bounds'
                WHEN row_no > min(row_no) OVER (PARTITION BY sheet, name, usable)
                THEN 'repeated_name'
                ELSE 'ok' END AS status
    FROM described
)
SELECT *, CASE WHEN status = 'ok'
               THEN row_number() OVER (PARTITION BY sheet, status ORDER BY row_no)
          END::INTEGER AS field_no
FROM judged
