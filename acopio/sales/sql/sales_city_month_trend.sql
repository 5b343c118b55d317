WITH monthly AS (
    SELECT ciudad, date_trunc('month', fecha) AS first_day, count(*) AS n, sum(cantidad) AS units
    FROM ventas JOIN clientes USING (id_cliente)
    WHERE fecha IS NOT NULL
    GROUP BY ALL
), calendar AS (
    SELECT ciudad, unnest(generate_series((SELECT min(first_day) FROM monthly),
                                          (SELECT max(first_day) FROM monthly),
                                          INTERVAL 1 MONTH)) AS first_day
    FROM (SELECT DISTINCT ciudad FROM monthly)
), series AS (
    SELECT c.ciudad, c.first_day, coalesce(n, 0) AS n, coalesce(units, 0) AS units
    FROM calendar c
    LEFT JOIN monthly m ON m.ciudad IS NOT DISTINCT FROM c.ciudad AND m.first_day = c.first_day
)
SELECT ciudad, strftime(first_day, '%Y-%m') AS mes, n AS transacciones, units::BIGINT AS unidades,
       (n - lag(n) OVER city) / nullif(lag(n) OVER city, 0) AS growth,
       lag(n, 12) OVER city AS transacciones_year_before,
       sum(units) OVER (PARTITION BY ciudad, year(first_day) ORDER BY first_day)::BIGINT
           AS unidades_year_to_date
FROM series
WINDOW city AS (PARTITION BY ciudad ORDER BY first_day)
