-- Each answer once, with its body as JSON if that is an object.
WITH documents AS (
    SELECT DISTINCT *,
           CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body::JSON END AS doc
    FROM search_pages
)
SELECT *, CASE WHEN doc IS NULL THEN 'broken'
               WHEN coalesce(json_array_length(doc, '$.tracks.items'), 0) = 0 THEN 'no_items'
               WHEN page_offset >= coalesce(try_cast(doc ->> '$.tracks.total' AS BIGINT), 0)
               THEN 'past_total' END AS stop
FROM documents
