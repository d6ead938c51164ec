-- Saved keys holding an account while the log sends more account records.
WITH recs AS (
  SELECT coalesce(account.account_id, 'default-account-id') AS account_id,
         coalesce(account.active_card, false) AS active_card,
         coalesce(account.available_limit, 0) AS available_limit,
         log_partition, log_offset
  FROM messages
  WHERE account IS NOT NULL
    AND NOT ("transaction" IS NOT NULL AND "transaction"."time" IS NULL)
), firsts AS (
  SELECT *, count(*) OVER (PARTITION BY account_id) AS n,
         row_number() OVER (PARTITION BY account_id ORDER BY log_offset, log_partition) AS rn
  FROM recs
)
SELECT s.account_id,
       s.account.active_card AS saved_active_card,
       s.account.available_limit AS saved_available_limit,
       f.active_card AS incoming_active_card,
       f.available_limit AS incoming_available_limit,
       CAST(f.n AS BIGINT) AS records,
       (f.active_card IS DISTINCT FROM s.account.active_card
        OR f.available_limit IS DISTINCT FROM s.account.available_limit) AS differs
FROM auth_state s JOIN firsts f ON f.account_id = s.account_id AND f.rn = 1
WHERE s.account IS NOT NULL
