-- uses: priced_sales
SELECT grouping(ciudad, sale_year, age_band)::INTEGER AS rolled_up, ciudad, sale_year, age_band,
       count(*) AS total_compras, count(DISTINCT id_cliente) AS buyers,
       sum(amount)::DOUBLE AS monto_total
FROM (
    SELECT *, year(fecha)::INTEGER AS sale_year,
           CASE WHEN edad BETWEEN 0 AND 119 THEN edad // 10 * 10 END::INTEGER AS age_band
    FROM priced_sales JOIN clientes USING (id_cliente)
)
GROUP BY CUBE (ciudad, sale_year, age_band)
HAVING count(*) > 0
