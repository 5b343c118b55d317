-- uses: batch_typed_transactions
SELECT txn_ref, file_id, line_no, lag(file_id) OVER versions AS previous_file_id, name,
       lag(new_value) OVER versions AS old_value, new_value
FROM (
    SELECT file_id, line_no, COLUMNS(* EXCLUDE (file_id, line_no))::VARCHAR
    FROM batch_typed_transactions
    WHERE status = 'ok'
)
UNPIVOT INCLUDE NULLS (new_value FOR name IN (
    txn_time, kind, parent_ref, cents, currency, response, card, merchant, id_venta
))
WINDOW versions AS (PARTITION BY txn_ref, name ORDER BY file_id, line_no)
QUALIFY previous_file_id IS NOT NULL AND old_value IS DISTINCT FROM new_value
