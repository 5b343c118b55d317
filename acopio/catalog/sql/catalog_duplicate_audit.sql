-- uses: track_entries
SELECT run_id, country, genre, track_name, artist, count(*) AS copies,
       count(DISTINCT album) AS albums,
       first(popularity ORDER BY page_offset, item_pos) AS kept_popularity,
       max(popularity) AS best_popularity, best_popularity - kept_popularity AS popularity_lost
FROM track_entries
GROUP BY run_id, country, genre, track_name, artist
HAVING count(*) > 1
