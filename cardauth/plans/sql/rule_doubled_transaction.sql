-- Transactions repeating the previous one (ids, merchant, amount) within 120 s.
SELECT log_partition, log_offset, account_id, 'DOUBLED_TRANSACTION' AS code
FROM context
WHERE has_txn AND prev IS NOT NULL
  AND epoch_us(t_time) < epoch_us(prev."time") + 120000000
  AND t_id = prev.transaction_id AND t_account = prev.txn_account_id
  AND t_merchant IS NOT DISTINCT FROM prev.merchant AND t_amount = prev.amount
