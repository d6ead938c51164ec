-- Every valid event with its key's state before it: the first stored
-- account, the previous transaction (after defaults) and the anchored window
-- left by that previous transaction.
WITH ev AS (
  SELECT log_partition, log_offset,
         CASE WHEN account IS NOT NULL THEN coalesce(account.account_id, 'default-account-id')
              ELSE coalesce("transaction".account_id, 'default-account-id') END AS account_id,
         account IS NOT NULL AS has_account,
         "transaction" IS NOT NULL AS has_txn,
         coalesce(account.active_card, false) AS a_active,
         coalesce(account.available_limit, 0) AS a_limit,
         coalesce("transaction".transaction_id, 'default-transaction-id') AS t_id,
         coalesce("transaction".account_id, 'default-account-id') AS t_account,
         "transaction".merchant AS t_merchant,
         coalesce("transaction".amount, 0) AS t_amount,
         "transaction"."time" AS t_time
  FROM messages
  WHERE (account IS NOT NULL OR "transaction" IS NOT NULL)
    AND NOT ("transaction" IS NOT NULL AND "transaction"."time" IS NULL)
), before AS (
  SELECT e.*,
         first_value(CASE WHEN has_account THEN {'active_card': a_active, 'available_limit': a_limit} END
                     IGNORE NULLS) OVER w AS prior,
         last_value(CASE WHEN has_txn THEN {'transaction_id': t_id, 'txn_account_id': t_account,
                                            'merchant': t_merchant, 'amount': t_amount,
                                            'time': t_time} END IGNORE NULLS) OVER w AS prev,
         last_value(CASE WHEN has_txn THEN {'p': log_partition, 'o': log_offset} END
                    IGNORE NULLS) OVER w AS prev_id
  FROM ev e
  WINDOW w AS (PARTITION BY account_id ORDER BY log_offset, log_partition
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT b.*, timezone('UTC', make_timestamp(tw.anchor_us)) AS window_start, CAST(tw.pos AS BIGINT) AS window_count
FROM before b
LEFT JOIN tx_windows tw
  ON tw.account_id = b.account_id AND tw.log_partition = b.prev_id.p AND tw.log_offset = b.prev_id.o
