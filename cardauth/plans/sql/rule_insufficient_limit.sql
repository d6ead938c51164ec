-- Transactions above the stored limit.
SELECT log_partition, log_offset, account_id, 'INSUFFICIENT_LIMIT' AS code
FROM context WHERE has_txn AND t_amount > prior.available_limit
