SELECT ciudad, strftime(fecha, '%Y-%m') AS mes, count(*) AS transacciones,
       sum(cantidad)::BIGINT AS unidades
FROM ventas JOIN clientes USING (id_cliente)
GROUP BY ciudad, mes
ORDER BY ciudad NULLS FIRST, mes NULLS FIRST
