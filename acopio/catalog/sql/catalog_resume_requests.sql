-- uses: catalog_run_report
WITH wanted AS (
    SELECT run_id, country, genre, unnest([0, 10, 20, 30, 40]) AS page_offset
    FROM catalog_run_report
    WHERE status IN ('not_started', 'broken')
), attempts AS (
    SELECT run_id, country, genre, page_offset, count(*) AS made FROM parsed_answers GROUP BY ALL
)
SELECT run_id, genre, page_offset, country, coalesce(made, 0) AS attempts_made
FROM wanted
LEFT JOIN chosen_pages USING (run_id, country, genre, page_offset)
LEFT JOIN attempts USING (run_id, country, genre, page_offset)
QUALIFY doc IS NULL
    AND count(*) FILTER (stop IN ('no_items', 'past_total'))
            OVER (PARTITION BY run_id, genre ORDER BY page_offset) = 0
