-- uses: checked_loads
SELECT ciudad, strftime(fecha, '%Y-%m') AS mes, count(*) AS transacciones,
       sum(cantidad)::BIGINT AS unidades, max(load_id) AS last_load_id
FROM (
    SELECT id_cliente, fecha, cantidad, NULL AS load_id FROM ventas
    UNION ALL
    SELECT id_cliente, fecha, cantidad, load_id FROM checked_loads WHERE status = 'accepted'
) JOIN clientes USING (id_cliente)
GROUP BY ciudad, mes
