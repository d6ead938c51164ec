-- Valid transactions older than the key's previous transaction in offset order.
WITH ev AS (
  SELECT log_partition, log_offset,
         CASE WHEN account IS NOT NULL THEN coalesce(account.account_id, 'default-account-id')
              ELSE coalesce("transaction".account_id, 'default-account-id') END AS account_id,
         "transaction"."time" AS t, ingested_at
  FROM messages
  WHERE "transaction" IS NOT NULL AND "transaction"."time" IS NOT NULL
), tx AS (
  SELECT *, lag(t) OVER (PARTITION BY account_id ORDER BY log_offset, log_partition) AS previous_time
  FROM ev
)
SELECT log_partition, log_offset, account_id, t AS "time", previous_time,
       (epoch_us(previous_time) - epoch_us(t)) / 1e6 AS behind_seconds,
       (epoch_us(ingested_at) - epoch_us(t)) / 1e6 AS ingest_lag_seconds
FROM tx
WHERE t < previous_time
