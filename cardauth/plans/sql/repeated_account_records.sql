-- Keys with two or more valid account records: the stored (first) pair and
-- how many later records differ from it.
WITH records AS (
  SELECT log_partition, log_offset,
         coalesce(account.account_id, 'default-account-id') AS account_id,
         coalesce(account.active_card, false) AS active_card,
         coalesce(account.available_limit, 0) AS available_limit
  FROM messages
  WHERE account IS NOT NULL
    AND NOT ("transaction" IS NOT NULL AND "transaction"."time" IS NULL)
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY log_offset, log_partition) AS rn
  FROM records
), stored AS (
  SELECT account_id, active_card AS s_active, available_limit AS s_limit FROM ranked WHERE rn = 1
)
SELECT r.account_id,
       CAST(count(*) AS BIGINT) AS records,
       any_value(s.s_active) AS stored_active_card,
       CAST(any_value(s.s_limit) AS INTEGER) AS stored_available_limit,
       CAST(count(*) FILTER (WHERE r.rn > 1 AND (r.active_card <> s.s_active
                                                 OR r.available_limit <> s.s_limit)) AS BIGINT) AS changed,
       CAST(count(DISTINCT (r.active_card, r.available_limit)) AS BIGINT) AS distinct_pairs
FROM ranked r JOIN stored s USING (account_id)
GROUP BY r.account_id
HAVING count(*) >= 2
