-- uses: checked_loads
SELECT load_id, row_no, status,
       CASE WHEN status = 'accepted'
            THEN (SELECT coalesce(max(id_venta), 0) FROM ventas)
                 + row_number() OVER (PARTITION BY status ORDER BY load_id, row_no) END AS id_venta,
       id_cliente, id_producto,
       CASE WHEN status = 'accepted' THEN fecha END AS fecha,
       CASE WHEN status = 'accepted' THEN cantidad END AS cantidad
FROM checked_loads
