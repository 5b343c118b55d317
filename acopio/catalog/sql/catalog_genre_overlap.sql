-- uses: track_listings
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY country, genre) AS tracks
    FROM (SELECT DISTINCT country, genre, track_name, artist FROM track_listings)
)
SELECT a.country, a.genre AS genre_a, b.genre AS genre_b, a.tracks AS tracks_a,
       b.tracks AS tracks_b, count(*) AS shared_tracks,
       count(*) / (a.tracks + b.tracks - count(*)) AS jaccard
FROM members a
JOIN members b ON a.country = b.country AND a.genre < b.genre
    AND a.track_name IS NOT DISTINCT FROM b.track_name AND a.artist = b.artist
GROUP BY a.country, a.genre, b.genre, a.tracks, b.tracks
