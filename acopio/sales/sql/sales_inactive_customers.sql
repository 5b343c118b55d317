SELECT id_cliente, nombre, ciudad
FROM clientes ANTI JOIN ventas USING (id_cliente)
