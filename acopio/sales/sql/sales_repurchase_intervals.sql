WITH gaps AS (
    SELECT id_cliente, id_producto,
           fecha - lag(fecha) OVER (PARTITION BY id_cliente, id_producto ORDER BY fecha) AS days
    FROM ventas JOIN clientes USING (id_cliente) JOIN productos USING (id_producto)
    WHERE fecha IS NOT NULL
    GROUP BY id_cliente, id_producto, fecha
)
SELECT id_producto, count(*) AS buyers, count(days) AS repeat_buyers, avg(days) AS mean_days_between
FROM (SELECT id_producto, avg(days) AS days FROM gaps GROUP BY id_cliente, id_producto)
GROUP BY id_producto
