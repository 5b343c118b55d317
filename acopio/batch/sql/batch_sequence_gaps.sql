WITH seen AS (
    SELECT file_id, try_cast(regexp_extract(line_text, '^DT([0-9]{7})', 1) AS BIGINT) AS seq,
           count(*) AS copies
    FROM batch_lines
    GROUP BY ALL
), faults AS (
    SELECT file_id, seq, coalesce(copies, 0) AS copies,
           CASE WHEN copies IS NULL THEN 'missing' ELSE 'repeated' END AS problem
    FROM (SELECT file_id, unnest(generate_series(1, max(seq))) AS seq FROM seen GROUP BY file_id)
    LEFT JOIN seen USING (file_id, seq)
    WHERE copies IS DISTINCT FROM 1
)
SELECT file_id, min(seq) AS first_seq, max(seq) AS last_seq, problem,
       sum(copies)::BIGINT AS line_count
FROM (
    SELECT *, seq - row_number() OVER (PARTITION BY file_id, problem ORDER BY seq) AS island
    FROM faults
)
GROUP BY file_id, problem, island
