SELECT id_cliente, nombre, ciudad, max(fecha) AS last_purchase, count(fecha) AS num_compras
FROM ventas JOIN clientes USING (id_cliente)
GROUP BY id_cliente, nombre, ciudad
HAVING max(fecha) < DATE '2025-10-01'
