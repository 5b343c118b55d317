-- uses: priced_sales
SELECT v.id_venta, v.id_cliente, v.id_producto, v.fecha, strftime(v.fecha, '%Y-%m') AS mes,
       v.cantidad, ciudad, nombre_producto, amount::DOUBLE AS monto,
       c.id_cliente IS NOT NULL AND p.id_venta IS NOT NULL AS complete
FROM ventas v
LEFT JOIN clientes c ON c.id_cliente = v.id_cliente
LEFT JOIN priced_sales p ON p.id_venta = v.id_venta
