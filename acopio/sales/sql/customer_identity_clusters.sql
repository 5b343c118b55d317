WITH RECURSIVE folded AS (
    SELECT id_cliente, edad,
           trim(regexp_replace(lower(strip_accents(nombre)), ' +', ' ', 'g'), ' ') AS name,
           trim(regexp_replace(lower(strip_accents(ciudad)), ' +', ' ', 'g'), ' ') AS city
    FROM clientes
), links AS (
    SELECT x.id_cliente AS a, y.id_cliente AS b
    FROM folded x JOIN folded y USING (edad, city)
    WHERE city != '' AND x.name != '' AND y.name != '' AND levenshtein(x.name, y.name) <= 1
), reach AS (
    SELECT id_cliente, id_cliente AS other FROM clientes
    UNION
    SELECT id_cliente, b FROM reach JOIN links ON a = other
)
SELECT id_cliente, min(other) AS person_id, count(*) AS registrations
FROM reach
GROUP BY id_cliente
