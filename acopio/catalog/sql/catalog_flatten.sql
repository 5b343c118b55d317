-- uses: track_entries
SELECT run_id, country, genre, page_offset, item_pos,
       track_name, artist, album, popularity, duration_ms
FROM track_entries
