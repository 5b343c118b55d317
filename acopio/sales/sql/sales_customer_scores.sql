-- uses: priced_sales
WITH buyers AS (
    SELECT id_cliente, max(fecha) AS last_purchase, count(*) AS num_compras,
           coalesce(sum(amount), 0) AS spend, count(*) OVER () AS n
    FROM priced_sales JOIN clientes USING (id_cliente)
    WHERE fecha IS NOT NULL
    GROUP BY id_cliente
)
SELECT id_cliente, last_purchase, num_compras, spend::DOUBLE AS monto_total,
       (1 + 5 * (rank() OVER (ORDER BY last_purchase) - 1) // n)::INTEGER AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY num_compras) - 1) // n)::INTEGER AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // n)::INTEGER AS spend_score,
       rank() OVER (ORDER BY spend DESC) AS spend_rank
FROM buyers
