-- uses: basket_contents
WITH total AS (
    SELECT count(DISTINCT (id_cliente, fecha)) AS n FROM basket_contents
), held AS (
    SELECT *, count(*) OVER (PARTITION BY id_producto) AS holding FROM basket_contents
), pairs AS (
    SELECT a.id_producto AS product_a, b.id_producto AS product_b, count(*) AS baskets,
           a.holding AS baskets_a, b.holding AS baskets_b
    FROM held a JOIN held b USING (id_cliente, fecha)
    WHERE a.id_producto < b.id_producto
    GROUP BY ALL
)
SELECT *, baskets / baskets_a AS confidence,
       baskets * (SELECT n FROM total) / (baskets_a * baskets_b) AS lift
FROM pairs
WHERE baskets >= 2 AND baskets * 1000 >= (SELECT n FROM total)
