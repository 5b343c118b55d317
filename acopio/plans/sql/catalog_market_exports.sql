-- uses: catalog_refresh, default_genres
SELECT nullif(country, '') AS country, nullif(genre, '') AS genre, place, file_key,
       nullif(track_name, '') AS track_name, nullif(artist, '') AS artist,
       nullif(album, '') AS album, popularity, duration_ms, run_id,
       CASE WHEN genre NOT IN (SELECT unnest(genres) FROM default_genres) THEN 4
            WHEN country = 'CO' THEN 1 WHEN country = 'MX' THEN 2 ELSE 4 END AS request_no
FROM catalog_refresh
