-- uses: track_listings
SELECT run_id, country, genre, place, track_name, artist, album, popularity, duration_ms
FROM track_listings
