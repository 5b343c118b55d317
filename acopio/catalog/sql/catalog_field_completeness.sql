-- uses: track_entries
SELECT run_id, field_name, count(*) AS entries,
       count(*) FILTER (NOT json_exists(item, '$.' || field_name)) AS missing,
       count(*) FILTER (json_type(item, '$.' || field_name) = 'NULL') AS null_values,
       count(*) FILTER ((item -> ('$.' || field_name))::VARCHAR IN ('""', '[]', '{}', '0'))
           AS empty_values,
       missing + null_values + empty_values = entries AS unusable
FROM (
    SELECT run_id, item,
           unnest(['name', 'artists', 'album', 'popularity', 'duration_ms']) AS field_name
    FROM track_entries
)
GROUP BY run_id, field_name
