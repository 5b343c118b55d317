-- uses: catalog_run_report
SELECT country, genre, count(*) AS requests, count(*) FILTER (status = 'ok') AS delivered,
       max(run_id) AS last_run_id, arg_max(status, run_id) AS last_status,
       max(run_id) FILTER (status = 'ok') AS catalog_run_id,
       (arg_max(started_at::DATE, run_id)
        - arg_max(started_at::DATE, run_id) FILTER (status = 'ok'))::INTEGER AS days_behind
FROM catalog_run_report JOIN search_runs USING (run_id, country)
GROUP BY country, genre
