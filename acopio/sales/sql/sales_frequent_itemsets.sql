-- uses: basket_contents
WITH RECURSIVE total AS (
    SELECT count(DISTINCT (id_cliente, fecha)) AS n FROM basket_contents
), found AS (
    SELECT DISTINCT id_cliente, fecha, []::BIGINT[] AS items FROM basket_contents
    UNION ALL
    SELECT id_cliente, fecha, list_append(items, id_producto)
    FROM found JOIN basket_contents USING (id_cliente, fecha)
    WHERE len(items) = 0 OR id_producto > items[-1]
    QUALIFY 200 * count(*) OVER (PARTITION BY items, id_producto)
            >= greatest(400, (SELECT n FROM total))
)
SELECT array_to_string(items, ',') AS products, len(items)::INTEGER AS set_size,
       count(*) AS baskets, count(*) / (SELECT n FROM total) AS support
FROM found
WHERE len(items) > 0
GROUP BY items
