-- uses: track_listings
SELECT country, genre,
       row_number() OVER (PARTITION BY country, genre ORDER BY count(*) DESC, artist_name)::INTEGER
           AS place,
       artist_name, count(*) AS listings, count(DISTINCT [track_name, artist]) AS tracks,
       avg(popularity) AS mean_popularity
FROM (SELECT * EXCLUDE place, unnest(list_distinct(credits)) AS artist_name FROM track_listings)
GROUP BY country, genre, artist_name
QUALIFY place <= 10
