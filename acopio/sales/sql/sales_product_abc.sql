-- uses: priced_sales
WITH earnings AS (
    SELECT id_producto, coalesce(sum(amount), 0) AS revenue
    FROM productos LEFT JOIN priced_sales USING (id_producto)
    GROUP BY id_producto
), running AS (
    SELECT *, sum(revenue) OVER (ORDER BY revenue DESC, id_producto) AS so_far,
           sum(revenue) FILTER (revenue > 0) OVER () AS total
    FROM earnings
)
SELECT id_producto, revenue::DOUBLE AS monto_total,
       CASE WHEN revenue > 0 THEN so_far::DOUBLE / total::DOUBLE END AS cumulative_share,
       CASE WHEN revenue <= 0 THEN 'none'
            WHEN (so_far - revenue) * 100 < total * 80 THEN 'A'
            WHEN (so_far - revenue) * 100 < total * 95 THEN 'B'
            ELSE 'C' END AS abc_class
FROM running
