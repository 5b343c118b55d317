SELECT id_cliente, id_producto, count(*) AS sales_estimate
FROM ventas
WHERE id_cliente IS NOT NULL AND id_producto IS NOT NULL
GROUP BY id_cliente, id_producto
QUALIFY count(*) * 2000 >= sum(count(*)) OVER ()
