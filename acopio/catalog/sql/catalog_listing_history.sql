-- uses: track_listings
WITH editions AS (
    SELECT *, row_number() OVER runs AS edition, lead(run_id) OVER runs AS next_run_id
    FROM (SELECT DISTINCT country, genre, run_id FROM track_listings)
    WINDOW runs AS (PARTITION BY country, genre ORDER BY run_id)
), listed AS (
    SELECT *, edition - row_number() OVER (PARTITION BY country, genre, track_name, artist
                                           ORDER BY run_id) AS stay
    FROM track_listings JOIN editions USING (country, genre, run_id)
)
SELECT country, genre, track_name, artist, min(run_id) AS from_run_id,
       last(next_run_id ORDER BY run_id) AS until_run_id, count(*) AS editions,
       min(place) AS best_place
FROM listed
GROUP BY country, genre, track_name, artist, stay
