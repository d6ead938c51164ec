-- Each distinct message with a member, its routing key and rank within the key.
WITH keyed AS (
  SELECT log_partition, log_offset,
         CASE WHEN account IS NOT NULL THEN coalesce(account.account_id, 'default-account-id')
              ELSE coalesce("transaction".account_id, 'default-account-id') END AS account_id
  FROM messages
  WHERE account IS NOT NULL OR "transaction" IS NOT NULL
)
SELECT log_partition, log_offset, account_id,
       CAST(row_number() OVER (PARTITION BY account_id ORDER BY log_partition, log_offset) AS BIGINT)
         AS seq_in_key
FROM keyed
