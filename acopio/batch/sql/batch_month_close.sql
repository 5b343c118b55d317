-- uses: batch_typed_transactions
-- Every close at which anything can change is totalled from scratch and set against the one before.
WITH versions AS (
    SELECT *, date_trunc('month', txn_time) AS month
    FROM batch_typed_transactions JOIN batch_files USING (file_id)
    WHERE status = 'ok'
), closes AS (
    SELECT closing, lead(closing) OVER (ORDER BY closing) AS next_closing
    FROM (SELECT DISTINCT unnest([month, date_trunc('month', received_at),
                                  date_trunc('month', received_at) - INTERVAL 1 MONTH]) AS closing
          FROM versions)
), counted AS (
    SELECT *
    FROM closes JOIN versions ON received_at < closing + INTERVAL 1 MONTH + INTERVAL 5 DAY
    QUALIFY row_number() OVER (PARTITION BY closing, txn_ref
                               ORDER BY file_id DESC, line_no DESC) = 1
), postings AS (
    SELECT *, unnest([closing, next_closing]) AS posted, unnest([1, -1]) AS sign
    FROM counted
    WHERE response = '00' AND month <= closing
)
SELECT strftime(posted, '%Y-%m') AS close_month, merchant, currency,
       strftime(month, '%Y-%m') AS txn_month, IF(posted = month, 'original', 'adjustment') AS entry,
       sum(sign)::BIGINT AS approved, sum(sign * cents)::BIGINT AS net_cents
FROM postings
WHERE posted IS NOT NULL
GROUP BY posted, merchant, currency, month
HAVING approved != 0 OR net_cents != 0
