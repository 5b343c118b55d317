-- uses: customer_identity_clusters, priced_sales
WITH voted AS (
    SELECT *, count(nombre) OVER (PARTITION BY person_id, nombre) AS name_votes,
           count(edad) OVER (PARTITION BY person_id, edad) AS age_votes,
           count(ciudad) OVER (PARTITION BY person_id, ciudad) AS city_votes
    FROM clientes JOIN customer_identity_clusters USING (id_cliente)
), persons AS (
    SELECT person_id, registrations,
           first(nombre ORDER BY name_votes DESC, id_cliente) AS nombre,
           first(edad ORDER BY age_votes DESC, id_cliente) AS edad,
           first(ciudad ORDER BY city_votes DESC, id_cliente) AS ciudad
    FROM voted
    GROUP BY ALL
), spend AS (
    SELECT person_id, count(*) AS purchases, sum(cantidad)::BIGINT AS unidades_totales,
           sum(amount)::DOUBLE AS monto_total
    FROM priced_sales JOIN customer_identity_clusters USING (id_cliente)
    GROUP BY person_id
)
SELECT persons.*, coalesce(purchases, 0) AS num_compras, unidades_totales, monto_total
FROM persons LEFT JOIN spend USING (person_id)
