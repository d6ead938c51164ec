-- Every valid transaction with the anchored window it falls in: the window's
-- start (epoch microseconds) and the transaction's position in it. A
-- recursive walk over each key's transactions in offset order.
WITH RECURSIVE ev AS (
  SELECT log_partition, log_offset,
         CASE WHEN account IS NOT NULL THEN coalesce(account.account_id, 'default-account-id')
              ELSE coalesce("transaction".account_id, 'default-account-id') END AS account_id,
         "transaction" IS NOT NULL AS has_txn,
         epoch_us("transaction"."time") AS time_us
  FROM messages
  WHERE (account IS NOT NULL OR "transaction" IS NOT NULL)
    AND NOT ("transaction" IS NOT NULL AND "transaction"."time" IS NULL)
), tx AS (
  SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY log_offset, log_partition) AS tn
  FROM ev WHERE has_txn
), win AS (
  SELECT account_id, tn, time_us AS anchor_us, 1 AS pos FROM tx WHERE tn = 1
  UNION ALL
  SELECT t.account_id, t.tn,
         CASE WHEN t.time_us < w.anchor_us + 120000000 THEN w.anchor_us ELSE t.time_us END,
         CASE WHEN t.time_us < w.anchor_us + 120000000 THEN w.pos + 1 ELSE 1 END
  FROM win w JOIN tx t ON t.account_id = w.account_id AND t.tn = w.tn + 1
)
SELECT t.account_id, t.log_partition, t.log_offset, t.tn, w.anchor_us, w.pos
FROM win w JOIN tx t USING (account_id, tn)
