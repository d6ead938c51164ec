-- Each key's first flagged transaction and how many transactions came before it.
WITH t AS (
  SELECT v.log_partition, v.log_offset, v.account_id, v.violations,
         count(*) OVER (PARTITION BY v.account_id ORDER BY v.log_offset, v.log_partition
                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_transactions
  FROM verdicts v JOIN messages m USING (log_partition, log_offset)
  WHERE m."transaction" IS NOT NULL
), firsts AS (
  SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY log_partition, log_offset) AS rn
  FROM t WHERE len(violations) > 0
)
SELECT account_id, log_partition, log_offset, violations,
       CAST(prior_transactions AS BIGINT) AS prior_transactions
FROM firsts WHERE rn = 1
