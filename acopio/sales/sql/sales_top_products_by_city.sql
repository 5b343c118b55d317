WITH units AS (
    SELECT ciudad, strftime(fecha, '%Y-%m') AS mes, id_producto, nombre_producto,
           sum(cantidad)::BIGINT AS unidades_vendidas, count(*) AS num_transacciones
    FROM ventas JOIN clientes USING (id_cliente) JOIN productos USING (id_producto)
    GROUP BY ALL
)
SELECT ciudad, mes,
       row_number() OVER (PARTITION BY ciudad, mes
                          ORDER BY unidades_vendidas DESC NULLS LAST, id_producto)::INTEGER AS place,
       id_producto, nombre_producto, unidades_vendidas, num_transacciones
FROM units
QUALIFY place <= 5
