-- uses: record_values
WITH counts AS (
    SELECT name, value, count(*) AS copies FROM record_values GROUP BY name, value
)
SELECT name,
       coalesce(sum(copies) FILTER (value IS NULL), 0)::BIGINT AS null_values,
       count(value) AS distinct_values,
       coalesce(sum(copies) FILTER (regexp_full_match(value, '[0-9]+')), 0)::BIGINT AS digit_values,
       min(length(value))::INTEGER AS min_length, max(length(value))::INTEGER AS max_length,
       first(value ORDER BY copies DESC, value) FILTER (value IS NOT NULL) AS top_value,
       coalesce(max(copies) FILTER (value IS NOT NULL), 0) AS top_count
FROM layout_fields LEFT JOIN counts USING (name)
WHERE sheet = 'Body' AND status = 'ok'
GROUP BY name
