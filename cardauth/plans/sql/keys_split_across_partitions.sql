-- Routing keys whose distinct messages lie in two or more log partitions.
WITH keyed AS (
  SELECT CASE WHEN account IS NOT NULL THEN coalesce(account.account_id, 'default-account-id')
              ELSE coalesce("transaction".account_id, 'default-account-id') END AS account_id,
         log_partition
  FROM messages
  WHERE account IS NOT NULL OR "transaction" IS NOT NULL
)
SELECT account_id, list_sort(list(DISTINCT log_partition)) AS partitions,
       CAST(count(*) AS BIGINT) AS messages
FROM keyed
GROUP BY account_id
HAVING count(DISTINCT log_partition) >= 2
