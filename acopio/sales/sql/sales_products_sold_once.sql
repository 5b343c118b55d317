SELECT nombre_producto, sum(cantidad)::BIGINT AS unidades_vendidas, count(*) AS num_transacciones
FROM ventas JOIN productos USING (id_producto)
GROUP BY id_producto, nombre_producto
HAVING count(*) = 1
