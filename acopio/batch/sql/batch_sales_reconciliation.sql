-- uses: batch_transaction_upsert, priced_sales
WITH paid AS (
    SELECT id_venta, count(*) AS payments, sum(cents)::BIGINT AS paid_cents
    FROM batch_transaction_upsert
    WHERE kind = 'CP' AND response = '00' AND currency = 'COP' AND id_venta IS NOT NULL
    GROUP BY id_venta
)
SELECT paid.*, (amount * 100)::BIGINT AS due_cents,
       CASE WHEN v.id_venta IS NULL THEN 'unknown_sale' WHEN due_cents IS NULL THEN 'unpriced'
            WHEN paid_cents = due_cents THEN 'matched' WHEN paid_cents > due_cents THEN 'overpaid'
            ELSE 'underpaid' END AS status
FROM paid
LEFT JOIN ventas v ON v.id_venta = paid.id_venta
LEFT JOIN priced_sales p ON p.id_venta = paid.id_venta
