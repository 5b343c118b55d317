-- uses: parsed_answers
SELECT * FROM parsed_answers
WHERE http_status = 200 AND page_offset IN (0, 10, 20, 30, 40)
QUALIFY attempt = min(attempt) OVER (PARTITION BY run_id, country, genre, page_offset)
