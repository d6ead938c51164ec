-- Runs of consecutive doubled transactions behind their original charge.
WITH t AS (
  SELECT v.account_id, v.log_partition, v.log_offset,
         list_contains(v.violations, 'DOUBLED_TRANSACTION') AS dup,
         coalesce(m."transaction".transaction_id, 'default-transaction-id') AS transaction_id,
         m."transaction".merchant AS merchant,
         coalesce(m."transaction".amount, 0) AS amount
  FROM verdicts v JOIN messages m USING (log_partition, log_offset)
  WHERE m."transaction" IS NOT NULL
), tagged AS (
  SELECT *,
         last_value(CASE WHEN NOT dup THEN {'o': log_offset, 'p': log_partition} END IGNORE NULLS)
           OVER (PARTITION BY account_id ORDER BY log_offset, log_partition
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS origin
  FROM t
)
SELECT account_id,
       arg_min(log_offset, {'o': log_offset, 'p': log_partition}) AS first_offset,
       arg_max(log_offset, {'o': log_offset, 'p': log_partition}) AS last_offset,
       CAST(count(*) AS BIGINT) AS length,
       arg_min(transaction_id, {'o': log_offset, 'p': log_partition}) AS transaction_id,
       arg_min(merchant, {'o': log_offset, 'p': log_partition}) AS merchant,
       arg_min(amount, {'o': log_offset, 'p': log_partition}) AS amount
FROM tagged
WHERE origin IS NOT NULL
GROUP BY account_id, origin
HAVING count(*) >= 2
