-- Per UTC hour of transaction time: keys transacting, keys flagged, transactions.
WITH t AS (
  SELECT timezone('UTC', date_trunc('hour', timezone('UTC', m."transaction"."time"))) AS txn_hour,
         v.account_id, len(v.violations) > 0 AS flagged
  FROM verdicts v JOIN messages m USING (log_partition, log_offset)
  WHERE m."transaction" IS NOT NULL
)
SELECT txn_hour,
       CAST(count(DISTINCT account_id) AS BIGINT) AS active,
       CAST(count(DISTINCT account_id) FILTER (WHERE flagged) AS BIGINT) AS rejected,
       CAST(count(*) AS BIGINT) AS transactions
FROM t
GROUP BY txn_hour
