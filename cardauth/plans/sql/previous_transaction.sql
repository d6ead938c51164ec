-- The previous transaction each valid event meets.
SELECT log_partition, log_offset, account_id,
       prev.transaction_id AS prev_transaction_id, prev.txn_account_id AS prev_txn_account_id,
       prev.merchant AS prev_merchant, prev.amount AS prev_amount, prev."time" AS prev_time
FROM context
