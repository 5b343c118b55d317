-- uses: track_listings
SELECT s.run_id, s.country, s.genre, track_name, artist, previous_run_id,
       max(place) FILTER (l.run_id = previous_run_id) AS old_place,
       max(place) FILTER (l.run_id = s.run_id) AS new_place,
       CASE WHEN old_place IS NULL THEN 'entered' WHEN new_place IS NULL THEN 'left'
            WHEN new_place < old_place THEN 'up' ELSE 'down' END AS movement
FROM (
    SELECT run_id, country, genre,
           lag(run_id) OVER (PARTITION BY country, genre ORDER BY run_id) AS previous_run_id
    FROM track_listings
    WHERE place = 1
    QUALIFY previous_run_id IS NOT NULL
) s
JOIN track_listings l
    ON l.country = s.country AND l.genre = s.genre AND l.run_id IN (s.run_id, previous_run_id)
GROUP BY s.run_id, s.country, s.genre, track_name, artist, previous_run_id
HAVING old_place IS DISTINCT FROM new_place
