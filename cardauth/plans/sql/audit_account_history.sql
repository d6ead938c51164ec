-- The busiest key's whole history: state met and verdict per event.
WITH keyed AS (
  SELECT log_partition, log_offset,
         CASE WHEN account IS NOT NULL THEN coalesce(account.account_id, 'default-account-id')
              ELSE coalesce("transaction".account_id, 'default-account-id') END AS account_id
  FROM messages
  WHERE account IS NOT NULL OR "transaction" IS NOT NULL
), busiest AS (
  SELECT account_id FROM keyed GROUP BY account_id ORDER BY count(*) DESC, account_id LIMIT 1
), ranked AS (
  SELECT log_partition, log_offset,
         row_number() OVER (PARTITION BY account_id ORDER BY log_partition, log_offset) AS seq_in_key
  FROM keyed WHERE account_id IN (SELECT account_id FROM busiest)
)
SELECT c.log_partition, c.log_offset, CAST(r.seq_in_key AS BIGINT) AS seq_in_key,
       c.prior IS NOT NULL AS prior_exists, c.prior.available_limit AS prior_available_limit,
       c.window_start, c.window_count, c.prev."time" AS prev_time, v.violations
FROM context c
JOIN ranked r USING (log_partition, log_offset)
JOIN verdicts v USING (log_partition, log_offset)
