-- uses: chosen_pages
WITH stops AS (
    SELECT run_id, country, genre, page_offset,
           CASE WHEN page_offset = 50 THEN 'budget' WHEN attempt IS NULL THEN 'broken' ELSE stop END
               AS reason
    FROM (
        SELECT DISTINCT run_id, country, genre, unnest([0, 10, 20, 30, 40, 50]) AS page_offset
        FROM search_pages
    ) LEFT JOIN chosen_pages USING (run_id, country, genre, page_offset)
)
SELECT run_id, country, genre, arg_min(reason, page_offset) AS outcome,
       (min(page_offset) // 10)::INTEGER AS pages_kept
FROM stops
WHERE reason IS NOT NULL
GROUP BY run_id, country, genre
