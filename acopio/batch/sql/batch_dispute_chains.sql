-- uses: batch_transaction_upsert
WITH RECURSIVE ancestors AS (
    SELECT txn_ref, parent_ref AS ancestor FROM batch_transaction_upsert WHERE parent_ref IS NOT NULL
    UNION
    SELECT a.txn_ref, t.parent_ref
    FROM ancestors a JOIN batch_transaction_upsert t ON t.txn_ref = a.ancestor
    WHERE t.parent_ref IS NOT NULL
), walks AS (
    SELECT a.txn_ref, count(*) AS steps, count(t.txn_ref) AS found,
           max(t.txn_ref) FILTER (t.parent_ref IS NULL) AS root_ref,
           max(t.cents) FILTER (t.parent_ref IS NULL) AS root_cents
    FROM ancestors a LEFT JOIN batch_transaction_upsert t ON t.txn_ref = a.ancestor
    GROUP BY a.txn_ref
)
SELECT txn_ref,
       CASE WHEN root_ref IS NOT NULL THEN 'root' WHEN found < steps THEN 'missing'
            ELSE 'cycle' END AS ending,
       root_ref, root_cents, CASE WHEN root_ref IS NOT NULL THEN steps END::INTEGER AS depth
FROM walks
