-- uses: priced_sales
SELECT id_cliente, id_producto, nombre, nombre_producto, sum(amount)::DOUBLE AS monto_total
FROM priced_sales JOIN clientes USING (id_cliente)
GROUP BY id_cliente, id_producto, nombre, nombre_producto
ORDER BY sum(amount) DESC NULLS LAST, id_cliente, id_producto
LIMIT 1
