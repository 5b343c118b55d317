-- uses: batch_transaction_upsert
WITH daily AS (
    SELECT merchant, currency, txn_time::DATE AS txn_date,
           count(*) FILTER (response = '00') AS approved,
           count(*) FILTER (response IS DISTINCT FROM '00') AS declined,
           coalesce(sum(cents) FILTER (response = '00' AND cents > 0), 0)::BIGINT AS charged_cents,
           coalesce(sum(cents) FILTER (response = '00' AND cents < 0), 0)::BIGINT AS returned_cents,
           coalesce(sum(cents) FILTER (response = '00'), 0)::BIGINT AS net_cents
    FROM batch_transaction_upsert
    GROUP BY ALL
)
SELECT *, sum(net_cents) OVER (PARTITION BY merchant, currency ORDER BY txn_date)::BIGINT
              AS balance_cents
FROM daily
