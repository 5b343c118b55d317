-- uses: batch_transaction_upsert
SELECT txn_ref, lag(txn_ref) OVER alike AS previous_ref,
       date_diff('second', lag(txn_time) OVER alike, txn_time) AS seconds_apart,
       card, merchant, cents
FROM batch_transaction_upsert
WHERE kind = 'CP' AND response = '00'
  AND card IS NOT NULL AND merchant IS NOT NULL AND currency IS NOT NULL
WINDOW alike AS (PARTITION BY card, merchant, currency, cents ORDER BY txn_time, txn_ref)
QUALIFY seconds_apart <= 120
