-- uses: batch_typed_transactions
SELECT strftime(txn_time, '%Y-%m') AS txn_month, count(*) AS transactions,
       list(days ORDER BY days)[(count(*) + 1) // 2] AS median_days,
       list(days ORDER BY days)[(99 * count(*) + 99) // 100] AS p99_days, max(days) AS max_days
FROM (
    SELECT txn_time, (received_at::DATE - txn_time::DATE)::INTEGER AS days
    FROM batch_typed_transactions JOIN batch_files USING (file_id)
    WHERE status = 'ok'
    QUALIFY row_number() OVER (PARTITION BY txn_ref ORDER BY file_id, line_no) = 1
)
GROUP BY txn_month
