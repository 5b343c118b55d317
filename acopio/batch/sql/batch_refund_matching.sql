-- uses: batch_transaction_upsert
SELECT r.parent_ref, count(*) AS refunds, (-sum(r.cents))::BIGINT AS refunded_cents,
       p.cents AS purchase_cents,
       CASE WHEN p.cents IS NULL THEN 'no_purchase' WHEN refunded_cents < p.cents THEN 'partial'
            WHEN refunded_cents = p.cents THEN 'full' ELSE 'excess' END AS status
FROM batch_transaction_upsert r
LEFT JOIN batch_transaction_upsert p
    ON p.txn_ref = r.parent_ref AND p.kind = 'CP' AND p.response = '00'
WHERE r.kind = 'DV' AND r.response = '00'
GROUP BY r.parent_ref, p.cents
