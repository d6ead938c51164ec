-- Keys with valid transactions and no valid account record at all.
WITH ev AS (
  SELECT CASE WHEN account IS NOT NULL THEN coalesce(account.account_id, 'default-account-id')
              ELSE coalesce("transaction".account_id, 'default-account-id') END AS account_id,
         account IS NOT NULL AS has_account,
         "transaction" IS NOT NULL AS has_txn,
         coalesce("transaction".amount, 0) AS amount,
         "transaction"."time" AS t
  FROM messages
  WHERE (account IS NOT NULL OR "transaction" IS NOT NULL)
    AND NOT ("transaction" IS NOT NULL AND "transaction"."time" IS NULL)
)
SELECT account_id,
       CAST(count(*) FILTER (WHERE has_txn) AS BIGINT) AS transactions,
       CAST(sum(amount) FILTER (WHERE has_txn) AS BIGINT) AS total_amount,
       min(t) FILTER (WHERE has_txn) AS first_time,
       max(t) FILTER (WHERE has_txn) AS last_time
FROM ev
GROUP BY account_id
HAVING count(*) FILTER (WHERE has_account) = 0 AND count(*) FILTER (WHERE has_txn) > 0
