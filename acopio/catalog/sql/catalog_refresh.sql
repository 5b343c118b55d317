-- uses: track_listings
SELECT country, genre, place, regexp_replace(genre, '[^\pL\pN_-]', '_', 'g') AS file_key, run_id,
       track_name, artist, album, popularity, duration_ms
FROM track_listings
QUALIFY run_id = max(run_id) OVER (PARTITION BY country, genre)
