-- uses: priced_sales
WITH cities AS (
    SELECT ciudad, count(*) AS n, sum(amount) AS revenue, (sum(amount) * 100)::HUGEINT AS cents
    FROM priced_sales JOIN clientes USING (id_cliente)
    GROUP BY ciudad
)
SELECT ciudad, n AS total_compras, revenue::DOUBLE AS monto_total,
       sign(cents) * ((2 * abs(cents) + n) // (2 * n)) / 100 AS ticket_promedio,
       rank() OVER (ORDER BY revenue DESC NULLS LAST)::INTEGER AS ranking
FROM cities
ORDER BY ranking, ciudad NULLS FIRST
