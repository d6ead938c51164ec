-- Transactions meeting no stored account.
SELECT log_partition, log_offset, account_id, 'ACCOUNT_NOT_INITIALIZED' AS code
FROM context WHERE has_txn AND prior IS NULL
