-- Each key's state after the whole log: first account, last transaction
-- (ids after defaults) and the window of that last transaction.
WITH ev AS (
  SELECT log_partition, log_offset, account, "transaction",
         CASE WHEN account IS NOT NULL THEN coalesce(account.account_id, 'default-account-id')
              ELSE coalesce("transaction".account_id, 'default-account-id') END AS account_id
  FROM messages
  WHERE (account IS NOT NULL OR "transaction" IS NOT NULL)
    AND NOT ("transaction" IS NOT NULL AND "transaction"."time" IS NULL)
), first_account AS (
  SELECT account_id,
         {'active_card': coalesce(account.active_card, false),
          'available_limit': coalesce(account.available_limit, 0)} AS account
  FROM ev WHERE account IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY log_offset, log_partition) = 1
), last_txn AS (
  SELECT account_id,
         {'transaction_id': coalesce("transaction".transaction_id, 'default-transaction-id'),
          'account_id': coalesce("transaction".account_id, 'default-account-id'),
          'merchant': "transaction".merchant,
          'amount': coalesce("transaction".amount, 0),
          'time': "transaction"."time"} AS last_transaction
  FROM ev WHERE "transaction" IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY log_offset DESC, log_partition DESC) = 1
), last_window AS (
  SELECT account_id, timezone('UTC', make_timestamp(anchor_us)) AS window_start, CAST(pos AS BIGINT) AS window_count
  FROM tx_windows
  QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY tn DESC) = 1
)
SELECT k.account_id, a.account, t.last_transaction, w.window_start, w.window_count
FROM (SELECT DISTINCT account_id FROM ev) k
LEFT JOIN first_account a USING (account_id)
LEFT JOIN last_txn t USING (account_id)
LEFT JOIN last_window w USING (account_id)
