-- Account records meeting an already stored account.
SELECT log_partition, log_offset, account_id, 'ACCOUNT_ALREADY_INITIALIZED' AS code
FROM context WHERE has_account AND prior IS NOT NULL
