SELECT DISTINCT id_cliente, fecha, id_producto
FROM ventas
WHERE id_cliente IS NOT NULL AND fecha IS NOT NULL AND id_producto IS NOT NULL
