WITH flags AS (
    SELECT id_venta,
           v.id_cliente IS NULL AS null_customer,
           v.id_cliente IS NOT NULL AND c.id_cliente IS NULL AS unknown_customer,
           v.id_producto IS NULL AS null_product,
           v.id_producto IS NOT NULL AND p.id_producto IS NULL AS unknown_product,
           p.id_producto IS NOT NULL AND isfinite(precio) IS NOT TRUE AS unpriced_product,
           fecha IS NULL AS null_date,
           cantidad IS NULL AS null_quantity,
           (cantidad <= 0) IS TRUE AS nonpositive_quantity,
           id_venta > min(id_venta) OVER (PARTITION BY v.id_cliente, v.id_producto, fecha, cantidad)
               AS repeated_entry
    FROM ventas v
    LEFT JOIN clientes c ON c.id_cliente = v.id_cliente
    LEFT JOIN productos p ON p.id_producto = v.id_producto
), problems AS (
    SELECT unnest(['null_customer', 'unknown_customer', 'null_product', 'unknown_product',
                   'unpriced_product', 'null_date', 'null_quantity', 'nonpositive_quantity',
                   'repeated_entry']) AS problem
)
SELECT problem, count(id_venta) AS sale_count, min(id_venta) AS first_id_venta,
       count(id_venta) / nullif((SELECT count(*) FROM ventas), 0) AS share
FROM problems
LEFT JOIN (UNPIVOT flags ON COLUMNS(* EXCLUDE id_venta) INTO NAME flag VALUE applies)
    ON flag = problem AND applies
GROUP BY problem
