-- uses: track_entries
WITH RECURSIVE together AS (
    SELECT DISTINCT a, unnest(credits) AS b
    FROM (SELECT DISTINCT credits, unnest(credits) AS a FROM track_entries)
), reach AS (
    SELECT a AS origin, a FROM together GROUP BY a HAVING a = min(b)
    UNION
    SELECT origin, b FROM reach JOIN together USING (a) WHERE b > origin
)
SELECT a AS artist_name, partners, group_name, count(*) OVER (PARTITION BY group_name) AS group_size
FROM (SELECT a, count(*) - 1 AS partners FROM together GROUP BY a)
JOIN (SELECT a, min(origin) AS group_name FROM reach GROUP BY a) USING (a)
