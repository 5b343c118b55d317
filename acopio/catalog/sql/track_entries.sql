-- uses: catalog_page_cutoff
WITH items AS (
    SELECT run_id, country, genre, page_offset,
           unnest(range(json_array_length(doc, '$.tracks.items')::BIGINT))::INTEGER AS item_pos,
           unnest(json_extract(doc, '$.tracks.items[*]')) AS item
    FROM chosen_pages JOIN catalog_page_cutoff USING (run_id, country, genre)
    WHERE outcome != 'broken' AND page_offset < 10 * pages_kept
)
SELECT *,
       CASE WHEN json_exists(item, '$.name') THEN item ->> '$.name' ELSE '' END AS track_name,
       list_filter(item ->> '$.artists[*].name', lambda name: name != '') AS credits,
       coalesce(array_to_string(credits, ', '), '') AS artist,
       CASE WHEN json_exists(item, '$.album.name') THEN item ->> '$.album.name' ELSE '' END AS album,
       CASE WHEN json_exists(item, '$.popularity') THEN (item ->> '$.popularity')::BIGINT ELSE 0 END
           AS popularity,
       CASE WHEN json_exists(item, '$.duration_ms') THEN (item ->> '$.duration_ms')::BIGINT ELSE 0 END
           AS duration_ms
FROM items
WHERE len(json_keys(item)) > 0
