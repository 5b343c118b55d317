-- uses: track_listings
SELECT track_name, artist, count(DISTINCT country) AS markets, count(*) AS listings,
       max(popularity) AS peak_popularity, max(run_id) AS last_run_id
FROM track_listings
GROUP BY track_name, artist
HAVING NOT bool_or(country = 'CO')
