-- Transaction ids (as sent) carried by two or more distinct valid messages.
WITH t AS (
  SELECT "transaction".transaction_id AS transaction_id,
         CASE WHEN account IS NOT NULL THEN coalesce(account.account_id, 'default-account-id')
              ELSE coalesce("transaction".account_id, 'default-account-id') END AS routing_key,
         coalesce("transaction".amount, 0) AS amount
  FROM messages
  WHERE "transaction" IS NOT NULL
    AND "transaction"."time" IS NOT NULL
    AND "transaction".transaction_id IS NOT NULL
)
SELECT transaction_id,
       CAST(count(*) AS BIGINT) AS messages,
       CAST(count(DISTINCT routing_key) AS BIGINT) AS keys,
       CAST(count(DISTINCT amount) AS BIGINT) AS amounts
FROM t
GROUP BY transaction_id
HAVING count(*) >= 2
