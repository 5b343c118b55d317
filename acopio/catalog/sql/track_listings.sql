-- uses: track_entries
SELECT *, row_number() OVER (PARTITION BY run_id, country, genre
                             ORDER BY popularity DESC NULLS LAST, page_offset, item_pos)::INTEGER
              AS place
FROM (
    SELECT * FROM track_entries
    QUALIFY row_number() OVER (PARTITION BY run_id, country, genre, track_name, artist
                               ORDER BY page_offset, item_pos) = 1
)
