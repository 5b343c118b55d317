-- uses: track_listings, default_genres
WITH asked AS (
    SELECT DISTINCT run_id, country,
           unnest(CASE WHEN len(genres) > 0 THEN genres ELSE (SELECT genres FROM default_genres) END)
               AS genre
    FROM search_runs
)
SELECT run_id, genre, country,
       CASE WHEN outcome IS NULL THEN 'not_started' WHEN outcome = 'broken' THEN 'broken'
            WHEN found IS NULL THEN 'empty' ELSE 'ok' END AS status,
       coalesce(found, 0) AS tracks_found, coalesce(kept, 0) AS tracks_kept
FROM asked
LEFT JOIN catalog_page_cutoff USING (run_id, country, genre)
LEFT JOIN (SELECT run_id, country, genre, count(*) AS found FROM track_entries GROUP BY ALL)
    USING (run_id, country, genre)
LEFT JOIN (SELECT run_id, country, genre, count(*) AS kept FROM track_listings GROUP BY ALL)
    USING (run_id, country, genre)
WHERE genre IS NOT NULL
