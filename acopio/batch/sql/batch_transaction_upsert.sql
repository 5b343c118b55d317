-- uses: batch_typed_transactions
SELECT txn_ref, * EXCLUDE (txn_ref, status), count(*) OVER (PARTITION BY txn_ref) AS versions
FROM batch_typed_transactions
WHERE status = 'ok'
QUALIFY row_number() OVER (PARTITION BY txn_ref ORDER BY file_id DESC, line_no DESC) = 1
