-- uses: track_listings
SELECT country, track_name, artist,
       first(album ORDER BY run_id DESC, genre) AS album,
       first(popularity ORDER BY run_id DESC, genre) AS popularity,
       first(duration_ms ORDER BY run_id DESC, genre) AS duration_ms,
       max(popularity) AS peak_popularity, min(run_id) AS first_run_id, max(run_id) AS last_run_id,
       count(DISTINCT run_id) AS runs_seen
FROM track_listings
GROUP BY country, track_name, artist
