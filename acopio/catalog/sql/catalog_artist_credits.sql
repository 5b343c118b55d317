-- uses: track_entries
SELECT track_name, artist, credited_name, min(list_position(credits, credited_name)) AS credit_no,
       count(DISTINCT (run_id, country, genre)) AS searches
FROM (SELECT *, unnest(credits) AS credited_name FROM track_entries)
GROUP BY track_name, artist, credited_name
