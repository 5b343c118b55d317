-- uses: catalog_refresh, default_genres
SELECT file_key, place, nullif(track_name, '') AS track_name, nullif(artist, '') AS artist,
       nullif(album, '') AS album, popularity, duration_ms, genre, country
FROM catalog_refresh
WHERE country = 'CO' AND genre IN (SELECT unnest(genres) FROM default_genres)
