-- uses: parsed_answers
SELECT run_id, country, genre, page_offset, attempt,
       CASE WHEN http_status IS NULL THEN 'no_answer' WHEN http_status = 429 THEN 'rate_limited'
            WHEN http_status = 401 THEN 'unauthorized' WHEN http_status != 200 THEN 'http_error'
            WHEN doc IS NULL THEN 'bad_json'
            WHEN (doc ->> '$.tracks') IS NULL THEN 'no_tracks'
            WHEN (doc ->> '$.tracks.items') IS NULL THEN 'no_items'
            WHEN (doc ->> '$.tracks.total') IS NULL THEN 'no_total' END AS reason,
       length(body)::INTEGER AS body_chars
FROM parsed_answers
WHERE reason IS NOT NULL
